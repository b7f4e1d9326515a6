SELECT DepartmentType, retention_risk, count(*) AS employees,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE (((sum(tenure_years))::HUGEINT * 200 + (count(*))) // (2 * (count(*))::HUGEINT))::DOUBLE / 100 END AS avg_tenure_years
FROM (
SELECT EmpID, DepartmentType, Title, PayZone, PerformanceScore, CurrentEmployeeRating,
       EmployeeStatus, StartDate, tenure_years,
       rank() OVER (PARTITION BY DepartmentType ORDER BY tenure_years DESC) AS tenure_rank_in_dept,
       CASE WHEN tenure_years >= 8 AND PerformanceScore = 'Exceeds' THEN 'Critical — Veteran High Performer'
            WHEN tenure_years >= 6 AND PayZone = 'Zone A' THEN 'At Risk — Long Tenure, Low Pay Zone'
            WHEN tenure_years >= 5 THEN 'Monitor — Senior Employee'
            ELSE 'Standard' END AS retention_risk
FROM (
    SELECT *, (2025 - year(StartDate) - CASE WHEN month(StartDate) * 100 + day(StartDate) > 101 THEN 1 ELSE 0 END)::BIGINT AS tenure_years FROM emp
    WHERE EmployeeStatus = 'Active' AND StartDate IS NOT NULL
)
WHERE tenure_years >= 5
) GROUP BY DepartmentType, retention_risk
