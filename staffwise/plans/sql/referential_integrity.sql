SELECT 'engagement' AS child_table,
       (SELECT count(DISTINCT EmpID) FROM emp WHERE EmpID IN (SELECT EmployeeID FROM eng)) AS matched_parents,
       (SELECT count(DISTINCT EmpID) FROM emp WHERE EmpID NOT IN (SELECT EmployeeID FROM eng)) AS unmatched_parents,
       (SELECT count(*) FROM eng WHERE EmployeeID NOT IN (SELECT EmpID FROM emp)) AS orphan_rows,
       (SELECT count(DISTINCT EmployeeID) FROM eng WHERE EmployeeID NOT IN (SELECT EmpID FROM emp)) AS orphan_ids
UNION ALL
SELECT 'training',
       (SELECT count(DISTINCT EmpID) FROM emp WHERE EmpID IN (SELECT EmployeeID FROM trn)),
       (SELECT count(DISTINCT EmpID) FROM emp WHERE EmpID NOT IN (SELECT EmployeeID FROM trn)),
       (SELECT count(*) FROM trn WHERE EmployeeID NOT IN (SELECT EmpID FROM emp)),
       (SELECT count(DISTINCT EmployeeID) FROM trn WHERE EmployeeID NOT IN (SELECT EmpID FROM emp))
