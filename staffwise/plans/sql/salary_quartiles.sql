SELECT tile::BIGINT AS salary_quartile,
       CASE tile WHEN 1 THEN 'Q1 — $30K–$47K' WHEN 2 THEN 'Q2 — $47K–$65K'
                 WHEN 3 THEN 'Q3 — $65K–$82K' ELSE 'Q4 — $82K–$100K' END AS salary_band,
       applicants, CASE WHEN (ycnt) = 0 THEN NULL ELSE (((ysum)::HUGEINT * 20 + (ycnt)) // (2 * (ycnt)::HUGEINT))::DOUBLE / 10 END AS avg_years_exp, offers,
       CASE WHEN (100 * salaries) = 0 THEN NULL ELSE (((cents)::HUGEINT * 2 + (100 * salaries)) // (2 * (100 * salaries)::HUGEINT))::DOUBLE / 1 END AS avg_salary_in_band
FROM (
    SELECT tile, count(*) AS applicants, sum(YearsOfExperience) AS ysum, count(YearsOfExperience) AS ycnt,
           count(*) FILTER (WHERE Status = 'Offered') AS offers,
           sum(DesiredSalary * 100)::HUGEINT AS cents, count(DesiredSalary) AS salaries
    FROM (SELECT *, ntile(4) OVER (ORDER BY DesiredSalary ASC NULLS FIRST, ApplicantID) AS tile FROM rec)
    GROUP BY tile
)
