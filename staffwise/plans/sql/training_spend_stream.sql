SELECT date_trunc('month', TrainingDate)::DATE AS month, count(*) AS sessions,
       count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS successful,
       CAST(sum(TrainingCost) AS DECIMAL(20, 2)) AS total_cost
FROM trn GROUP BY 1
