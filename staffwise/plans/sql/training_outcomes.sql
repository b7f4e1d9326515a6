SELECT TrainingOutcome, total, CASE WHEN (all_rows) = 0 THEN NULL ELSE (((100 * (total))::HUGEINT * 20 + (all_rows)) // (2 * (all_rows)::HUGEINT))::DOUBLE / 10 END AS pct, CASE WHEN (100) = 0 THEN NULL ELSE (((cents)::HUGEINT * 200 + (100)) // (2 * (100)::HUGEINT))::DOUBLE / 100 END AS total_cost
FROM (SELECT TrainingOutcome, count(*) AS total, sum(count(*)) OVER () AS all_rows,
             (sum(TrainingCost) * 100)::HUGEINT AS cents
      FROM trn GROUP BY TrainingOutcome)
