SELECT DepartmentType, PayZone, employees_in_zone,
       CASE WHEN (dept_n) = 0 THEN NULL ELSE (((100 * (employees_in_zone))::HUGEINT * 20 + (dept_n)) // (2 * (dept_n)::HUGEINT))::DOUBLE / 10 END AS pct_of_dept,
       attrited, CASE WHEN (employees_in_zone) = 0 THEN NULL ELSE (((100 * (attrited))::HUGEINT * 20 + (employees_in_zone)) // (2 * (employees_in_zone)::HUGEINT))::DOUBLE / 10 END AS attrition_pct
FROM (
    SELECT DepartmentType, PayZone, count(*) AS employees_in_zone,
           count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS attrited,
           sum(count(*)) OVER (PARTITION BY DepartmentType) AS dept_n
    FROM emp GROUP BY DepartmentType, PayZone
)
