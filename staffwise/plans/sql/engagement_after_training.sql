SELECT TrainingProgramName, count(DISTINCT session) AS sessions,
       count(*) FILTER (gap < 0) AS responses_before, avg(EngagementScore) FILTER (gap < 0) AS engagement_before,
       count(*) FILTER (gap > 0) AS responses_after, avg(EngagementScore) FILTER (gap > 0) AS engagement_after,
       avg(EngagementScore) FILTER (gap > 0) - avg(EngagementScore) FILTER (gap < 0) AS engagement_change
FROM (
    SELECT t.TrainingProgramName, t.session, g.EngagementScore, g.day - t.TrainingDate AS gap
    FROM (SELECT *, row_number() OVER () AS session FROM trn WHERE TrainingDate IS NOT NULL) t
    LEFT JOIN (SELECT *, try_strptime(SurveyDate, '%d-%m-%Y')::DATE AS day FROM eng WHERE EngagementScore IS NOT NULL) g
      ON g.EmployeeID = t.EmployeeID AND abs(g.day - t.TrainingDate) BETWEEN 1 AND 30
)
GROUP BY TrainingProgramName
