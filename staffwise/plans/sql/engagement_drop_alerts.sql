SELECT EmployeeID, day AS alert_date, score AS latest_score, last_score AS previous_score, earlier AS earlier_score
FROM (
    SELECT EmployeeID, day, score, lag(score) OVER w AS last_score, lag(score, 2) OVER w AS earlier
    FROM (
        SELECT EmployeeID, try_strptime(SurveyDate, '%d-%m-%Y')::DATE AS day, avg(EngagementScore) AS score
        FROM eng WHERE EngagementScore IS NOT NULL GROUP BY ALL
    )
    WHERE day IS NOT NULL WINDOW w AS (PARTITION BY EmployeeID ORDER BY day)
)
WHERE score < last_score AND last_score < earlier
