SELECT DepartmentType, headcount,
       CASE WHEN (rcnt) = 0 THEN NULL ELSE (((rsum)::HUGEINT * 200 + (rcnt)) // (2 * (rcnt)::HUGEINT))::DOUBLE / 100 END AS avg_rating,
       CASE WHEN (2) = 0 THEN NULL ELSE (((med2)::HUGEINT * 20 + (2)) // (2 * (2)::HUGEINT))::DOUBLE / 10 END AS median_rating,
       CASE WHEN (ecnt) = 0 THEN NULL ELSE (((esum)::HUGEINT * 200 + (ecnt)) // (2 * (ecnt)::HUGEINT))::DOUBLE / 100 END AS avg_engagement,
       CASE WHEN (scnt) = 0 THEN NULL ELSE (((ssum)::HUGEINT * 200 + (scnt)) // (2 * (scnt)::HUGEINT))::DOUBLE / 100 END AS avg_satisfaction,
       CASE WHEN (graded) = 0 THEN NULL ELSE (((100 * (succ))::HUGEINT * 20 + (graded)) // (2 * (graded)::HUGEINT))::DOUBLE / 10 END AS training_success_pct,
       CASE WHEN (100) = 0 THEN NULL ELSE (((cents)::HUGEINT * 2 + (100)) // (2 * (100)::HUGEINT))::DOUBLE / 1 END AS total_training_cost,
       CASE WHEN (headcount) = 0 THEN NULL ELSE (((100 * (attr))::HUGEINT * 20 + (headcount)) // (2 * (headcount)::HUGEINT))::DOUBLE / 10 END AS attrition_pct
FROM (
    SELECT e.DepartmentType, count(*) AS headcount,
           sum(e.CurrentEmployeeRating) AS rsum, count(e.CurrentEmployeeRating) AS rcnt,
           CAST(median(e.CurrentEmployeeRating) * 2 AS HUGEINT) AS med2,
           sum(g.esum) AS esum, sum(g.ecnt) AS ecnt, sum(g.ssum) AS ssum, sum(g.scnt) AS scnt,
           sum(t.successful) AS succ, sum(t.graded) AS graded,
           (sum(t.cost) * 100)::HUGEINT AS cents,
           count(*) FILTER (WHERE e.EmployeeStatus ILIKE '%terminated%') AS attr
    FROM emp e
    LEFT JOIN (
SELECT EmployeeID, count(*) AS responses,
       sum(EngagementScore) AS esum, count(EngagementScore) AS ecnt,
       sum(SatisfactionScore) AS ssum, count(SatisfactionScore) AS scnt,
       sum(WorkLifeBalanceScore) AS wsum, count(WorkLifeBalanceScore) AS wcnt
FROM eng GROUP BY EmployeeID
) g ON g.EmployeeID = e.EmpID
    LEFT JOIN (
SELECT EmployeeID, count(*) AS sessions, count(TrainingOutcome) AS graded,
       count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS successful,
       sum(TrainingCost) AS cost, min(TrainingDate) AS first_training, max(TrainingDate) AS last_training
FROM trn GROUP BY EmployeeID
) t ON t.EmployeeID = e.EmpID
    WHERE e.DepartmentType IS NOT NULL
    GROUP BY e.DepartmentType
)
