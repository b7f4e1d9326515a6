SELECT EmpID, DepartmentType, Title, PayZone, CurrentEmployeeRating, PerformanceScore,
       CASE WHEN (rcnt) = 0 THEN NULL ELSE (((rsum)::HUGEINT * 200 + (rcnt)) // (2 * (rcnt)::HUGEINT))::DOUBLE / 100 END AS dept_avg_rating,
       CASE WHEN CurrentEmployeeRating IS NULL THEN NULL ELSE CASE WHEN (rcnt) = 0 THEN NULL ELSE sign((CurrentEmployeeRating * rcnt - rsum)) * (((abs((CurrentEmployeeRating * rcnt - rsum)))::HUGEINT * 200 + (rcnt)) // (2 * (rcnt)::HUGEINT))::DOUBLE / 100 END END AS diff_from_avg,
       CASE WHEN CurrentEmployeeRating * rcnt - rsum >= rcnt THEN 'Above Average'
            WHEN CurrentEmployeeRating * rcnt - rsum <= -rcnt THEN 'Below Average'
            ELSE 'At Average' END AS rating_tier
FROM (
    SELECT *, sum(CurrentEmployeeRating) OVER (PARTITION BY DepartmentType) AS rsum,
           count(CurrentEmployeeRating) OVER (PARTITION BY DepartmentType) AS rcnt
    FROM emp
)
ORDER BY DepartmentType ASC NULLS FIRST, CurrentEmployeeRating DESC NULLS LAST, EmpID
LIMIT 8
