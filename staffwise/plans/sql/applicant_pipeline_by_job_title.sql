SELECT JobTitle, EducationLevel, applicants, applied, in_review, interviewing, offered, rejected,
       CASE WHEN applicants = 0 THEN NULL ELSE ((100 * offered::HUGEINT * 20 + applicants) // (2 * applicants::HUGEINT))::DOUBLE / 10 END AS offer_rate_pct,
       CASE WHEN applicants = 0 THEN NULL ELSE ((100 * rejected::HUGEINT * 20 + applicants) // (2 * applicants::HUGEINT))::DOUBLE / 10 END AS rejection_rate_pct
FROM (
    SELECT JobTitle, EducationLevel, count(*) AS applicants,
           count(*) FILTER (WHERE lower(Status) = 'applied') AS applied,
           count(*) FILTER (WHERE lower(Status) = 'in review') AS in_review,
           count(*) FILTER (WHERE lower(Status) = 'interviewing') AS interviewing,
           count(*) FILTER (WHERE lower(Status) = 'offered') AS offered,
           count(*) FILTER (WHERE lower(Status) = 'rejected') AS rejected
    FROM rec GROUP BY JobTitle, EducationLevel
)
