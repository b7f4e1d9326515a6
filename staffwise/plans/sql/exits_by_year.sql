SELECT exit_year, DepartmentType, leavers, voluntary, for_cause,
       leavers - voluntary - for_cause AS other_terminated,
       CASE WHEN leavers = 0 THEN NULL ELSE ((100 * voluntary::HUGEINT * 20 + leavers) // (2 * leavers::HUGEINT))::DOUBLE / 10 END AS voluntary_pct,
       CASE WHEN ycnt = 0 THEN NULL
            ELSE sign(ysum) * ((abs(ysum)::HUGEINT * 200 + ycnt) // (2 * ycnt::HUGEINT))::DOUBLE / 100 END AS avg_tenure_at_exit,
       CASE WHEN rcnt = 0 THEN NULL ELSE ((rsum::HUGEINT * 200 + rcnt) // (2 * rcnt::HUGEINT))::DOUBLE / 100 END AS avg_rating
FROM (
    SELECT year(ExitDate) AS exit_year, DepartmentType,
           count(*) AS leavers,
           count(*) FILTER (WHERE lower(EmployeeStatus) = 'voluntarily terminated') AS voluntary,
           count(*) FILTER (WHERE lower(EmployeeStatus) = 'terminated for cause') AS for_cause,
           sum(years) AS ysum, count(years) AS ycnt,
           sum(CurrentEmployeeRating) AS rsum, count(CurrentEmployeeRating) AS rcnt
    FROM (
        SELECT *,
               CASE WHEN StartDate <= ExitDate THEN
                   year(ExitDate) - year(StartDate)
                   - CASE WHEN month(ExitDate) * 100 + day(ExitDate) < month(StartDate) * 100 + day(StartDate) THEN 1 ELSE 0 END
               END AS years
        FROM emp WHERE lower(EmployeeStatus) LIKE '%terminated%'
    ) x
    GROUP BY 1, 2
)
