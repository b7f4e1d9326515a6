SELECT DepartmentType,
       CASE q WHEN 1 THEN 'Top 25%' WHEN 2 THEN 'Upper Mid' WHEN 3 THEN 'Lower Mid' ELSE 'Bottom 25%' END AS rating_band,
       q AS quartile, total, attrited, CASE WHEN (total) = 0 THEN NULL ELSE (((100 * (attrited))::HUGEINT * 20 + (total)) // (2 * (total)::HUGEINT))::DOUBLE / 10 END AS attrition_pct
FROM (
    SELECT DepartmentType, q, count(*) AS total, count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS attrited
    FROM (
SELECT *, ntile(4) OVER (PARTITION BY DepartmentType ORDER BY CurrentEmployeeRating DESC NULLS LAST, EmpID)::BIGINT AS q
FROM emp
) GROUP BY DepartmentType, q
)
