SELECT experience_band, EducationLevel, applicants,
       CASE WHEN scnt = 0 OR cents IS NULL THEN NULL
            ELSE sign(cents) * ((abs(cents)::HUGEINT * 200 + scnt * 100) // (2 * scnt * 100::HUGEINT))::DOUBLE / 100 END AS avg_desired_salary,
       min_desired_salary, max_desired_salary, offered,
       CASE WHEN applicants = 0 THEN NULL ELSE ((100 * offered::HUGEINT * 20 + applicants) // (2 * applicants::HUGEINT))::DOUBLE / 10 END AS offer_rate_pct
FROM (
    SELECT CASE WHEN YearsOfExperience >= 16 THEN '16+ years' WHEN YearsOfExperience >= 11 THEN '11-15 years'
                WHEN YearsOfExperience >= 6 THEN '6-10 years' WHEN YearsOfExperience >= 3 THEN '3-5 years'
                WHEN YearsOfExperience >= 0 THEN '0-2 years' END AS experience_band,
           EducationLevel,
           count(*) AS applicants,
           sum(CAST(DesiredSalary * 100 AS BIGINT)) AS cents,
           count(DesiredSalary) AS scnt,
           CAST(min(DesiredSalary) AS DOUBLE) AS min_desired_salary,
           CAST(max(DesiredSalary) AS DOUBLE) AS max_desired_salary,
           count(*) FILTER (WHERE lower(Status) = 'offered') AS offered
    FROM rec
    GROUP BY 1, 2
)
