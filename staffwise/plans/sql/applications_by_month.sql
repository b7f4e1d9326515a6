SELECT application_month, applications, open, offered, rejected,
       CASE WHEN applications = 0 THEN NULL ELSE ((100 * offered::HUGEINT * 20 + applications) // (2 * applications::HUGEINT))::DOUBLE / 10 END AS offer_rate_pct,
       CASE WHEN scnt = 0 OR cents IS NULL THEN NULL
            ELSE sign(cents) * ((abs(cents)::HUGEINT * 200 + scnt * 100) // (2 * scnt * 100::HUGEINT))::DOUBLE / 100 END AS avg_desired_salary
FROM (
    SELECT date_trunc('month', ApplicationDate)::DATE AS application_month,
           count(*) AS applications,
           count(*) FILTER (WHERE lower(Status) IN ('applied', 'in review', 'interviewing')) AS open,
           count(*) FILTER (WHERE lower(Status) = 'offered') AS offered,
           count(*) FILTER (WHERE lower(Status) = 'rejected') AS rejected,
           sum(CAST(DesiredSalary * 100 AS BIGINT)) AS cents,
           count(DesiredSalary) AS scnt
    FROM rec
    GROUP BY 1
)
