SELECT tenure_band, count(DISTINCT EmpID) AS respondents, count(*) AS responses,
       CASE WHEN count(e) = 0 THEN NULL ELSE ((sum(e)::HUGEINT * 200 + count(e)) // (2 * count(e)::HUGEINT))::DOUBLE / 100 END AS avg_engagement,
       CASE WHEN count(s) = 0 THEN NULL ELSE ((sum(s)::HUGEINT * 200 + count(s)) // (2 * count(s)::HUGEINT))::DOUBLE / 100 END AS avg_satisfaction,
       CASE WHEN count(w) = 0 THEN NULL ELSE ((sum(w)::HUGEINT * 200 + count(w)) // (2 * count(w)::HUGEINT))::DOUBLE / 100 END AS avg_work_life_balance
FROM (
    SELECT EmpID, e, s, w,
           CASE WHEN years >= 11 THEN 'over 10 years' WHEN years >= 6 THEN '6-10 years'
                WHEN years >= 3 THEN '3-5 years' WHEN years >= 1 THEN '1-2 years'
                WHEN years >= 0 THEN 'under 1 year' END AS tenure_band
    FROM (
        SELECT EmpID, EngagementScore AS e, SatisfactionScore AS s, WorkLifeBalanceScore AS w,
               CASE WHEN StartDate <= d THEN
                   year(d) - year(StartDate)
                   - CASE WHEN month(d) * 100 + day(d) < month(StartDate) * 100 + day(StartDate) THEN 1 ELSE 0 END
               END AS years
        FROM (SELECT *, try_strptime(SurveyDate, '%d-%m-%Y')::DATE AS d FROM eng) g
        JOIN emp ON emp.EmpID = g.EmployeeID
    ) x
) y
GROUP BY tenure_band
