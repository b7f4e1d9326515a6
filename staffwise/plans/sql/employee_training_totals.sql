SELECT e.EmpID, e.DepartmentType, t.sessions, t.graded, t.successful,
       t.cost AS total_cost, t.first_training, t.last_training
FROM emp e JOIN (
SELECT EmployeeID, count(*) AS sessions, count(TrainingOutcome) AS graded,
       count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS successful,
       sum(TrainingCost) AS cost, min(TrainingDate) AS first_training, max(TrainingDate) AS last_training
FROM trn GROUP BY EmployeeID
) t ON t.EmployeeID = e.EmpID
