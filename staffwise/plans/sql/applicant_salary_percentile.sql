SELECT ApplicantID, DesiredSalary,
       CASE WHEN n = 1 THEN 0.0 ELSE CASE WHEN (n - 1) = 0 THEN NULL ELSE (((100 * (before))::HUGEINT * 20 + (n - 1)) // (2 * (n - 1)::HUGEINT))::DOUBLE / 10 END END AS salary_percentile,
       salary_quartile
FROM (
    SELECT ApplicantID, DesiredSalary,
           rank() OVER (ORDER BY DesiredSalary ASC NULLS FIRST) - 1 AS before,
           count(*) OVER () AS n,
           ntile(4) OVER (ORDER BY DesiredSalary ASC NULLS FIRST, ApplicantID)::BIGINT AS salary_quartile
    FROM rec
)
