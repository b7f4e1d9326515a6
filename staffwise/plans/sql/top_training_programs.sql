SELECT TrainingProgramName, total, CASE WHEN (all_rows) = 0 THEN NULL ELSE (((100 * (total))::HUGEINT * 20 + (all_rows)) // (2 * (all_rows)::HUGEINT))::DOUBLE / 10 END AS pct,
       rank() OVER (ORDER BY total DESC) AS program_rank
FROM (SELECT TrainingProgramName, count(*) AS total, sum(count(*)) OVER () AS all_rows
      FROM trn GROUP BY TrainingProgramName)
