SELECT EmpID, DepartmentType, Title, CurrentEmployeeRating, PerformanceScore, PayZone,
       CASE WHEN (d_n) = 0 THEN NULL ELSE (((100 * (d_at))::HUGEINT * 20 + (d_n)) // (2 * (d_n)::HUGEINT))::DOUBLE / 10 END AS dept_percentile,
       CASE WHEN (c_n) = 0 THEN NULL ELSE (((100 * (c_at))::HUGEINT * 20 + (c_n)) // (2 * (c_n)::HUGEINT))::DOUBLE / 10 END AS company_percentile,
       CASE WHEN 4 * c_at >= 3 * c_n THEN 'Top 25%'
            WHEN 2 * c_at >= c_n THEN 'Upper Mid'
            WHEN 4 * c_at >= c_n THEN 'Lower Mid'
            ELSE 'Bottom 25%' END AS company_rating_band
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY DepartmentType ORDER BY CurrentEmployeeRating ASC NULLS FIRST
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d_at,
           count(*) OVER (PARTITION BY DepartmentType) AS d_n,
           count(*) OVER (ORDER BY CurrentEmployeeRating ASC NULLS FIRST
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_at,
           count(*) OVER () AS c_n
    FROM emp
)
ORDER BY DepartmentType ASC NULLS FIRST, CurrentEmployeeRating DESC NULLS LAST, EmpID
LIMIT 10
