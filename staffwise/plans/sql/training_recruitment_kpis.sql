SELECT CASE WHEN (100) = 0 THEN NULL ELSE (((cents)::HUGEINT * 200 + (100)) // (2 * (100)::HUGEINT))::DOUBLE / 100 END AS total_training_cost,
       CASE WHEN (sessions) = 0 THEN NULL ELSE (((100 * (succ))::HUGEINT * 200 + (sessions)) // (2 * (sessions)::HUGEINT))::DOUBLE / 100 END AS training_success_pct,
       CASE WHEN (applicants) = 0 THEN NULL ELSE (((100 * (offers))::HUGEINT * 200 + (applicants)) // (2 * (applicants)::HUGEINT))::DOUBLE / 100 END AS offer_rate_pct
FROM (SELECT (sum(TrainingCost) * 100)::HUGEINT AS cents, count(*) AS sessions,
             count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS succ FROM trn)
CROSS JOIN (SELECT count(*) AS applicants, count(*) FILTER (WHERE Status = 'Offered') AS offers FROM rec)
