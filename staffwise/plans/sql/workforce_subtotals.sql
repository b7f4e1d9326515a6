SELECT concat_ws(',', CASE WHEN grouping(DepartmentType) = 0 THEN 'DepartmentType' END, CASE WHEN grouping(PayZone) = 0 THEN 'PayZone' END,
                 CASE WHEN grouping(PerformanceScore) = 0 THEN 'PerformanceScore' END, CASE WHEN grouping(EmployeeType) = 0 THEN 'EmployeeType' END) AS grouped_by,
       DepartmentType, PayZone, PerformanceScore, EmployeeType, count(*) AS headcount,
       count(*) FILTER (EmployeeStatus ILIKE '%terminated%') AS attrited,
       round(100 * count(*) FILTER (EmployeeStatus ILIKE '%terminated%')::DECIMAL(18, 0) / count(*), 1) AS attrition_pct,
       round(sum(CurrentEmployeeRating)::DECIMAL(18, 0) / nullif(count(CurrentEmployeeRating), 0), 2) AS avg_rating
FROM emp GROUP BY CUBE (DepartmentType, PayZone, PerformanceScore, EmployeeType)
