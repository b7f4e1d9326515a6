SELECT PerformanceScore,
       CASE PerformanceScore WHEN 'Exceeds' THEN 1 WHEN 'Fully Meets' THEN 2
            WHEN 'Needs Improvement' THEN 3 WHEN 'PIP' THEN 4 END::BIGINT AS perf_order,
       total, attrited, CASE WHEN (total) = 0 THEN NULL ELSE (((100 * (attrited))::HUGEINT * 20 + (total)) // (2 * (total)::HUGEINT))::DOUBLE / 10 END AS attrition_pct,
       CASE WHEN (rcnt) = 0 THEN NULL ELSE (((rsum)::HUGEINT * 200 + (rcnt)) // (2 * (rcnt)::HUGEINT))::DOUBLE / 100 END AS avg_numeric_rating
FROM (
    SELECT PerformanceScore, count(*) AS total, count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS attrited,
           sum(CurrentEmployeeRating) AS rsum, count(CurrentEmployeeRating) AS rcnt
    FROM emp GROUP BY PerformanceScore
)
