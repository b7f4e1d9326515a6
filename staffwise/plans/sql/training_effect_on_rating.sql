SELECT DepartmentType, trained, employees, sessions,
       CASE WHEN rcnt = 0 THEN NULL ELSE ((rsum::HUGEINT * 200 + rcnt) // (2 * rcnt::HUGEINT))::DOUBLE / 100 END AS avg_rating,
       attrited,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * attrited::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS attrition_rate_pct
FROM (
    SELECT e.DepartmentType, t.EmployeeID IS NOT NULL AS trained, count(*) AS employees,
           coalesce(sum(t.sessions), 0) AS sessions,
           sum(e.CurrentEmployeeRating) AS rsum, count(e.CurrentEmployeeRating) AS rcnt,
           count(*) FILTER (WHERE lower(e.EmployeeStatus) LIKE '%terminated%') AS attrited
    FROM emp e LEFT JOIN (
        SELECT EmployeeID, count(*) AS sessions FROM trn GROUP BY EmployeeID
    ) t ON t.EmployeeID = e.EmpID
    GROUP BY e.DepartmentType, trained
)
