SELECT age_band, employees, attrited,
       CASE WHEN employees = 0 THEN NULL ELSE ((100 * attrited::HUGEINT * 20 + employees) // (2 * employees::HUGEINT))::DOUBLE / 10 END AS attrition_rate_pct,
       CASE WHEN ycnt = 0 THEN NULL
            ELSE sign(ysum) * ((abs(ysum)::HUGEINT * 200 + ycnt) // (2 * ycnt::HUGEINT))::DOUBLE / 100 END AS avg_tenure_years,
       CASE WHEN rcnt = 0 THEN NULL ELSE ((rsum::HUGEINT * 200 + rcnt) // (2 * rcnt::HUGEINT))::DOUBLE / 100 END AS avg_rating
FROM (
    SELECT CASE WHEN age >= 55 THEN '55 and over' WHEN age >= 45 THEN '45-54'
                WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'
                WHEN age >= 0 THEN 'under 25' END AS age_band,
           count(*) AS employees,
           count(*) FILTER (WHERE attrited) AS attrited,
           sum(years) AS ysum, count(years) AS ycnt,
           sum(CurrentEmployeeRating) AS rsum, count(CurrentEmployeeRating) AS rcnt
    FROM (
        SELECT lower(EmployeeStatus) LIKE '%terminated%' AS attrited, CurrentEmployeeRating,
               CASE WHEN DOB <= e_end THEN
                   year(e_end) - year(DOB)
                   - CASE WHEN month(e_end) * 100 + day(e_end) < month(DOB) * 100 + day(DOB) THEN 1 ELSE 0 END
               END AS age,
               CASE WHEN StartDate <= e_end THEN
                   year(e_end) - year(StartDate)
                   - CASE WHEN month(e_end) * 100 + day(e_end) < month(StartDate) * 100 + day(StartDate) THEN 1 ELSE 0 END
               END AS years
        FROM (SELECT *, coalesce(ExitDate, DATE '2025-01-01') AS e_end FROM emp) x
    ) y
    GROUP BY 1
)
