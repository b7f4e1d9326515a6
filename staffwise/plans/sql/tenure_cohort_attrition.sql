SELECT start_year, employees, attrited,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * attrited::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS attrition_rate_pct,
       early_leavers,
       CASE WHEN attrited = 0 THEN NULL ELSE ((100 * early_leavers::HUGEINT * 20 + attrited) // (2 * attrited::HUGEINT))::DOUBLE / 10 END AS early_leaver_pct,
       CASE WHEN ycnt = 0 THEN NULL
            ELSE sign(ysum) * ((abs(ysum)::HUGEINT * 200 + ycnt) // (2 * ycnt::HUGEINT))::DOUBLE / 100 END AS avg_tenure_years
FROM (
    SELECT start_year, count(*) AS employees,
           count(*) FILTER (WHERE attrited) AS attrited,
           count(*) FILTER (WHERE attrited AND years < 2) AS early_leavers,
           sum(years) AS ysum, count(years) AS ycnt
    FROM (
        SELECT year(StartDate) AS start_year,
               lower(EmployeeStatus) LIKE '%terminated%' AS attrited,
               CASE WHEN StartDate <= e_end THEN
                   year(e_end) - year(StartDate)
                   - CASE WHEN month(e_end) * 100 + day(e_end) < month(StartDate) * 100 + day(StartDate) THEN 1 ELSE 0 END
               END AS years
        FROM (SELECT *, coalesce(ExitDate, DATE '2025-01-01') AS e_end FROM emp) x
    ) y
    GROUP BY start_year
)
