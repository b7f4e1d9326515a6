SELECT EmployeeType, employees,
       CASE WHEN rcnt = 0 THEN NULL ELSE ((rsum::HUGEINT * 200 + rcnt) // (2 * rcnt::HUGEINT))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * top::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS exceeds_pct,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * pip::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS pip_pct,
       attrited,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * attrited::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS attrition_rate_pct
FROM (
    SELECT EmployeeType, count(*) AS employees,
           sum(CurrentEmployeeRating) AS rsum, count(CurrentEmployeeRating) AS rcnt,
           count(*) FILTER (WHERE lower(PerformanceScore) = 'exceeds') AS top,
           count(*) FILTER (WHERE lower(PerformanceScore) = 'pip') AS pip,
           count(*) FILTER (WHERE lower(EmployeeStatus) LIKE '%terminated%') AS attrited
    FROM emp
    GROUP BY EmployeeType
)
