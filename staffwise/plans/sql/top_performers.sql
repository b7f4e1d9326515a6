SELECT EmpID, DepartmentType, Title, PayZone, PerformanceScore, CurrentEmployeeRating, percentile
FROM (
    SELECT *, CASE WHEN n = 1 THEN 0.0 ELSE CASE WHEN (n - 1) = 0 THEN NULL ELSE (((100 * (before))::HUGEINT * 20 + (n - 1)) // (2 * (n - 1)::HUGEINT))::DOUBLE / 10 END END AS percentile
    FROM (
        SELECT *, rank() OVER (ORDER BY CurrentEmployeeRating ASC NULLS FIRST) - 1 AS before,
               count(*) OVER () AS n
        FROM emp
    )
)
WHERE percentile >= 90
ORDER BY CurrentEmployeeRating DESC, DepartmentType ASC NULLS FIRST, EmpID ASC
LIMIT 10
