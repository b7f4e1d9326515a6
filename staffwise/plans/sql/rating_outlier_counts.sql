SELECT s.DepartmentType,
       count(o.EmpID) FILTER (WHERE o.z_score > 2) AS high_outliers,
       count(o.EmpID) FILTER (WHERE o.z_score < -2) AS low_outliers,
       any_value(s.m4)::DOUBLE / 10000 AS dept_mean,
       any_value(s.s4)::DOUBLE / 10000 AS dept_stddev
FROM (
SELECT DepartmentType, rcnt,
       CASE WHEN rcnt > 0 THEN CAST(round((CASE WHEN (rcnt) = 0 THEN NULL ELSE (((10000 * rsum)::HUGEINT * 2 + (rcnt)) // (2 * (rcnt)::HUGEINT))::DOUBLE / 1 END)) AS HUGEINT) END AS m4,
       CASE WHEN rcnt > 0 THEN CAST(round(sqrt((rcnt * rsq - rsum * rsum)::DOUBLE) / rcnt * 10000) AS HUGEINT) END AS s4
FROM (
    SELECT DepartmentType, count(CurrentEmployeeRating)::HUGEINT AS rcnt,
           sum(CurrentEmployeeRating)::HUGEINT AS rsum,
           sum(CurrentEmployeeRating * CurrentEmployeeRating)::HUGEINT AS rsq
    FROM emp WHERE DepartmentType IS NOT NULL GROUP BY DepartmentType
)
) s LEFT JOIN (
SELECT EmpID, DepartmentType, Title, PayZone, PerformanceScore, CurrentEmployeeRating,
       dept_mean, dept_stddev, z_score, EmployeeStatus,
       CASE WHEN z_score > 2 THEN 'Exceptional Outlier — Promote / Retain'
            WHEN z_score < -2 THEN 'Low Outlier — Intervention Needed' END AS outlier_action
FROM (
    SELECT e.*, s.m4::DOUBLE / 10000 AS dept_mean, s.s4::DOUBLE / 10000 AS dept_stddev,
           CASE WHEN s.s4 <> 0 AND e.CurrentEmployeeRating IS NOT NULL
                THEN CASE WHEN (s.s4) = 0 THEN NULL ELSE sign((e.CurrentEmployeeRating * 10000 - s.m4)) * (((abs((e.CurrentEmployeeRating * 10000 - s.m4)))::HUGEINT * 200 + (s.s4)) // (2 * (s.s4)::HUGEINT))::DOUBLE / 100 END END AS z_score
    FROM emp e JOIN (
SELECT DepartmentType, rcnt,
       CASE WHEN rcnt > 0 THEN CAST(round((CASE WHEN (rcnt) = 0 THEN NULL ELSE (((10000 * rsum)::HUGEINT * 2 + (rcnt)) // (2 * (rcnt)::HUGEINT))::DOUBLE / 1 END)) AS HUGEINT) END AS m4,
       CASE WHEN rcnt > 0 THEN CAST(round(sqrt((rcnt * rsq - rsum * rsum)::DOUBLE) / rcnt * 10000) AS HUGEINT) END AS s4
FROM (
    SELECT DepartmentType, count(CurrentEmployeeRating)::HUGEINT AS rcnt,
           sum(CurrentEmployeeRating)::HUGEINT AS rsum,
           sum(CurrentEmployeeRating * CurrentEmployeeRating)::HUGEINT AS rsq
    FROM emp WHERE DepartmentType IS NOT NULL GROUP BY DepartmentType
)
) s ON e.DepartmentType = s.DepartmentType
)
WHERE z_score > 2 OR z_score < -2
) o ON o.DepartmentType = s.DepartmentType
GROUP BY s.DepartmentType
