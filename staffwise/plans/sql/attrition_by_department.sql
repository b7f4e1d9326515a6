SELECT DepartmentType, total_employees, vol_left, cause_left, total_attrited,
       CASE WHEN (total_employees) = 0 THEN NULL ELSE (((100 * (total_attrited))::HUGEINT * 20 + (total_employees)) // (2 * (total_employees)::HUGEINT))::DOUBLE / 10 END AS attrition_rate_pct
FROM (
    SELECT DepartmentType, count(*) AS total_employees,
           count(*) FILTER (WHERE EmployeeStatus = 'Voluntarily Terminated') AS vol_left,
           count(*) FILTER (WHERE EmployeeStatus = 'Terminated for Cause') AS cause_left,
           count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS total_attrited
    FROM emp GROUP BY DepartmentType
)
