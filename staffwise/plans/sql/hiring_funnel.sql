SELECT EducationLevel, total_applicants, offers_made, rejected, interviewing,
       CASE WHEN (total_applicants) = 0 THEN NULL ELSE (((100 * (offers_made))::HUGEINT * 20 + (total_applicants)) // (2 * (total_applicants)::HUGEINT))::DOUBLE / 10 END AS offer_rate_pct,
       CASE WHEN (100 * salaries) = 0 THEN NULL ELSE (((cents)::HUGEINT * 2 + (100 * salaries)) // (2 * (100 * salaries)::HUGEINT))::DOUBLE / 1 END AS avg_desired_salary,
       CASE WHEN (100) = 0 THEN NULL ELSE (((min_cents)::HUGEINT * 2 + (100)) // (2 * (100)::HUGEINT))::DOUBLE / 1 END AS min_desired_salary,
       CASE WHEN (100) = 0 THEN NULL ELSE (((max_cents)::HUGEINT * 2 + (100)) // (2 * (100)::HUGEINT))::DOUBLE / 1 END AS max_desired_salary
FROM (
    SELECT EducationLevel, count(*) AS total_applicants,
           count(*) FILTER (WHERE lower(Status) = 'offered') AS offers_made,
           count(*) FILTER (WHERE lower(Status) = 'rejected') AS rejected,
           count(*) FILTER (WHERE lower(Status) = 'interviewing') AS interviewing,
           sum(DesiredSalary * 100)::HUGEINT AS cents, count(DesiredSalary) AS salaries,
           (min(DesiredSalary) * 100)::HUGEINT AS min_cents, (max(DesiredSalary) * 100)::HUGEINT AS max_cents
    FROM rec GROUP BY EducationLevel
)
