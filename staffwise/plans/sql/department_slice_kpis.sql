SELECT n AS total_employees, active AS active_employees,
       CASE WHEN (n) = 0 THEN NULL ELSE (((100 * (attr))::HUGEINT * 200 + (n)) // (2 * (n)::HUGEINT))::DOUBLE / 100 END AS attrition_rate_pct, CASE WHEN (ecnt) = 0 THEN NULL ELSE (((esum)::HUGEINT * 200 + (ecnt)) // (2 * (ecnt)::HUGEINT))::DOUBLE / 100 END AS avg_engagement
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE EmployeeStatus = 'Active') AS active,
             count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS attr
      FROM emp WHERE DepartmentType IN ('Production', 'Sales'))
CROSS JOIN (SELECT sum(EngagementScore) AS esum, count(EngagementScore) AS ecnt FROM eng
            WHERE EmployeeID IN (SELECT EmpID FROM emp WHERE DepartmentType IN ('Production', 'Sales')))
