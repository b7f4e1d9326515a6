SELECT training_year, TrainingType, sessions, trainees, training_days,
       CASE WHEN cents IS NULL THEN NULL ELSE sign(cents) * ((abs(cents)::HUGEINT * 200 + 100) // 200)::DOUBLE / 100 END AS total_cost,
       CASE WHEN cost_cnt = 0 OR cents IS NULL THEN NULL
            ELSE sign(cents) * ((abs(cents)::HUGEINT * 200 + cost_cnt * 100) // (2 * cost_cnt * 100::HUGEINT))::DOUBLE / 100 END AS avg_cost_per_session,
       CASE WHEN sessions = 0 THEN NULL ELSE ((100 * ok::HUGEINT * 20 + sessions) // (2 * sessions::HUGEINT))::DOUBLE / 10 END AS success_rate_pct
FROM (
    SELECT year(TrainingDate) AS training_year, TrainingType,
           count(*) AS sessions,
           count(DISTINCT EmployeeID) AS trainees,
           count(*) FILTER (WHERE TrainingOutcome IN ('Passed', 'Completed')) AS ok,
           sum(CAST(TrainingCost * 100 AS BIGINT)) AS cents,
           count(TrainingCost) AS cost_cnt,
           sum(TrainingDurationDays) AS training_days
    FROM trn
    GROUP BY 1, 2
)
