SELECT DepartmentType, headcount, trained, CASE WHEN (headcount) = 0 THEN NULL ELSE (((100 * (trained))::HUGEINT * 20 + (headcount)) // (2 * (headcount)::HUGEINT))::DOUBLE / 10 END AS coverage_pct,
       sessions, CASE WHEN (trained) = 0 THEN NULL ELSE (((sessions)::HUGEINT * 200 + (trained)) // (2 * (trained)::HUGEINT))::DOUBLE / 100 END AS sessions_per_trained
FROM (
    SELECT e.DepartmentType, count(*) AS headcount, count(t.EmployeeID) AS trained,
           coalesce(sum(t.sessions), 0) AS sessions
    FROM emp e LEFT JOIN (
SELECT EmployeeID, count(*) AS sessions, count(TrainingOutcome) AS graded,
       count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS successful,
       sum(TrainingCost) AS cost, min(TrainingDate) AS first_training, max(TrainingDate) AS last_training
FROM trn GROUP BY EmployeeID
) t ON t.EmployeeID = e.EmpID
    GROUP BY e.DepartmentType
)
