SELECT PerformanceScore,
       CASE PerformanceScore WHEN 'Exceeds' THEN 1 WHEN 'Fully Meets' THEN 2
            WHEN 'Needs Improvement' THEN 3 WHEN 'PIP' THEN 4 END::BIGINT AS perf_order,
       employee_count,
       CASE WHEN (ecnt) = 0 THEN NULL ELSE (((esum)::HUGEINT * 200 + (ecnt)) // (2 * (ecnt)::HUGEINT))::DOUBLE / 100 END AS avg_engagement,
       CASE WHEN (scnt) = 0 THEN NULL ELSE (((ssum)::HUGEINT * 200 + (scnt)) // (2 * (scnt)::HUGEINT))::DOUBLE / 100 END AS avg_satisfaction,
       CASE WHEN (wcnt) = 0 THEN NULL ELSE (((wsum)::HUGEINT * 200 + (wcnt)) // (2 * (wcnt)::HUGEINT))::DOUBLE / 100 END AS avg_wlb,
       min_engagement, max_engagement
FROM (
    SELECT e.PerformanceScore, count(DISTINCT e.EmpID) AS employee_count,
           sum(g.EngagementScore) AS esum, count(g.EngagementScore) AS ecnt,
           sum(g.SatisfactionScore) AS ssum, count(g.SatisfactionScore) AS scnt,
           sum(g.WorkLifeBalanceScore) AS wsum, count(g.WorkLifeBalanceScore) AS wcnt,
           min(g.EngagementScore) AS min_engagement, max(g.EngagementScore) AS max_engagement
    FROM emp e JOIN eng g ON g.EmployeeID = e.EmpID
    GROUP BY e.PerformanceScore
)
