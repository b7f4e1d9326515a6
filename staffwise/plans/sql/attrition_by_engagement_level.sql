SELECT engagement_level, employees, attrited,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * attrited::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS attrition_rate_pct,
       CASE WHEN rcnt = 0 THEN NULL ELSE ((rsum::HUGEINT * 200 + rcnt) // (2 * rcnt::HUGEINT))::DOUBLE / 100 END AS avg_rating
FROM (
    SELECT g.engagement_level, count(*) AS employees,
           count(*) FILTER (WHERE lower(e.EmployeeStatus) LIKE '%terminated%') AS attrited,
           sum(e.CurrentEmployeeRating) AS rsum, count(e.CurrentEmployeeRating) AS rcnt
    FROM emp e LEFT JOIN (
        SELECT EmployeeID,
               CASE WHEN count(EngagementScore) = 0 THEN NULL
                    ELSE CAST((sum(EngagementScore)::HUGEINT * 2 + count(EngagementScore))
                              // (2 * count(EngagementScore)::HUGEINT) AS INTEGER) END AS engagement_level
        FROM eng GROUP BY EmployeeID
    ) g ON g.EmployeeID = e.EmpID
    GROUP BY g.engagement_level
)
