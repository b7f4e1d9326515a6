SELECT EmpID, DepartmentType, Title, PayZone, PerformanceScore, CurrentEmployeeRating,
       dept_rank, (2025 - year(StartDate) - CASE WHEN month(StartDate) * 100 + day(StartDate) > 101 THEN 1 ELSE 0 END)::BIGINT AS tenure_years, EngagementScore, SatisfactionScore,
       CASE WHEN EngagementScore <= 2 AND SatisfactionScore <= 2 THEN 'CRITICAL — Actively Disengaged'
            WHEN EngagementScore <= 3 THEN 'HIGH RISK — Low Engagement'
            ELSE 'MONITOR' END AS flight_risk
FROM (
    SELECT e.*, g.EngagementScore, g.SatisfactionScore,
           rank() OVER (PARTITION BY e.DepartmentType ORDER BY e.CurrentEmployeeRating DESC NULLS LAST) AS dept_rank
    FROM emp e JOIN eng g ON g.EmployeeID = e.EmpID
    WHERE e.EmployeeStatus = 'Active'
)
WHERE PayZone = 'Zone A' AND CurrentEmployeeRating >= 4 AND PerformanceScore IN ('Exceeds', 'Fully Meets')
