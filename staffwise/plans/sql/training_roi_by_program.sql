SELECT TrainingProgramName, total_trainings, successful,
       CASE WHEN (total_trainings) = 0 THEN NULL ELSE (((100 * (successful))::HUGEINT * 20 + (total_trainings)) // (2 * (total_trainings)::HUGEINT))::DOUBLE / 10 END AS success_rate_pct,
       CASE WHEN (100) = 0 THEN NULL ELSE (((cents)::HUGEINT * 2 + (100)) // (2 * (100)::HUGEINT))::DOUBLE / 1 END AS total_cost,
       CASE WHEN (100 * successful) = 0 THEN NULL ELSE (((cents)::HUGEINT * 2 + (100 * successful)) // (2 * (100 * successful)::HUGEINT))::DOUBLE / 1 END AS cost_per_success
FROM (SELECT TrainingProgramName, count(*) AS total_trainings,
             count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS successful,
             (sum(TrainingCost) * 100)::HUGEINT AS cents
      FROM trn GROUP BY TrainingProgramName)
