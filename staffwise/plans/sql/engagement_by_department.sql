SELECT DepartmentType, headcount, surveyed, CASE WHEN (headcount) = 0 THEN NULL ELSE (((100 * (surveyed))::HUGEINT * 20 + (headcount)) // (2 * (headcount)::HUGEINT))::DOUBLE / 10 END AS coverage_pct,
       responses, CASE WHEN (ecnt) = 0 THEN NULL ELSE (((esum)::HUGEINT * 200 + (ecnt)) // (2 * (ecnt)::HUGEINT))::DOUBLE / 100 END AS avg_engagement, CASE WHEN (scnt) = 0 THEN NULL ELSE (((ssum)::HUGEINT * 200 + (scnt)) // (2 * (scnt)::HUGEINT))::DOUBLE / 100 END AS avg_satisfaction,
       CASE WHEN (wcnt) = 0 THEN NULL ELSE (((wsum)::HUGEINT * 200 + (wcnt)) // (2 * (wcnt)::HUGEINT))::DOUBLE / 100 END AS avg_wlb
FROM (
    SELECT e.DepartmentType, count(*) AS headcount, count(g.EmployeeID) AS surveyed,
           coalesce(sum(g.responses), 0) AS responses,
           sum(g.esum) AS esum, sum(g.ecnt) AS ecnt, sum(g.ssum) AS ssum, sum(g.scnt) AS scnt,
           sum(g.wsum) AS wsum, sum(g.wcnt) AS wcnt
    FROM emp e LEFT JOIN (
SELECT EmployeeID, count(*) AS responses,
       sum(EngagementScore) AS esum, count(EngagementScore) AS ecnt,
       sum(SatisfactionScore) AS ssum, count(SatisfactionScore) AS scnt,
       sum(WorkLifeBalanceScore) AS wsum, count(WorkLifeBalanceScore) AS wcnt
FROM eng GROUP BY EmployeeID
) g ON g.EmployeeID = e.EmpID
    GROUP BY e.DepartmentType
)
