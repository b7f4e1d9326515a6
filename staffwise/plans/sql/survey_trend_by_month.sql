SELECT DepartmentType, survey_month, respondents, responses,
       CASE WHEN ecnt = 0 THEN NULL ELSE ((esum::HUGEINT * 200 + ecnt) // (2 * ecnt::HUGEINT))::DOUBLE / 100 END AS avg_engagement,
       CASE WHEN scnt = 0 THEN NULL ELSE ((ssum::HUGEINT * 200 + scnt) // (2 * scnt::HUGEINT))::DOUBLE / 100 END AS avg_satisfaction,
       CASE WHEN wcnt = 0 THEN NULL ELSE ((wsum::HUGEINT * 200 + wcnt) // (2 * wcnt::HUGEINT))::DOUBLE / 100 END AS avg_wlb
FROM (
    SELECT e.DepartmentType, g.survey_month, count(*) AS respondents, sum(g.responses) AS responses,
           sum(g.esum) AS esum, sum(g.ecnt) AS ecnt, sum(g.ssum) AS ssum, sum(g.scnt) AS scnt,
           sum(g.wsum) AS wsum, sum(g.wcnt) AS wcnt
    FROM emp e JOIN (
        SELECT EmployeeID, survey_month, count(*) AS responses,
               sum(EngagementScore) AS esum, count(EngagementScore) AS ecnt,
               sum(SatisfactionScore) AS ssum, count(SatisfactionScore) AS scnt,
               sum(WorkLifeBalanceScore) AS wsum, count(WorkLifeBalanceScore) AS wcnt
        FROM (
            SELECT *,
                   CAST(date_trunc('month',
                       CASE WHEN regexp_full_match(SurveyDate, '(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})')
                             AND regexp_extract(SurveyDate, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 2)
                                 = regexp_extract(SurveyDate, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 4)
                            THEN try_cast(printf('%s-%02d-%02d',
                                   regexp_extract(SurveyDate, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 5),
                                   CAST(regexp_extract(SurveyDate, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 3) AS INT),
                                   CAST(regexp_extract(SurveyDate, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 1) AS INT)) AS DATE)
                       END) AS DATE) AS survey_month
            FROM eng
        ) dated
        GROUP BY EmployeeID, survey_month
    ) g ON g.EmployeeID = e.EmpID
    GROUP BY e.DepartmentType, g.survey_month
)
