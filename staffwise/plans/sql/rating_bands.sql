SELECT EmpID, DepartmentType, Title, PayZone, CurrentEmployeeRating, PerformanceScore,
       EmployeeStatus, GenderCode, q AS rating_quartile,
       CASE q WHEN 1 THEN 'Top 25% Performers' WHEN 2 THEN 'Upper Mid Performers'
              WHEN 3 THEN 'Lower Mid Performers' ELSE 'Bottom 25% Performers' END AS rating_band
FROM (
SELECT *, ntile(4) OVER (PARTITION BY DepartmentType ORDER BY CurrentEmployeeRating DESC NULLS LAST, EmpID)::BIGINT AS q
FROM emp
)
