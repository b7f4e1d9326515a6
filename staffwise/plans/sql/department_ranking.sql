SELECT EmpID, DepartmentType, Title, PayZone, CurrentEmployeeRating, PerformanceScore,
       rank() OVER w AS rating_rank, dense_rank() OVER w AS rating_dense_rank,
       row_number() OVER (PARTITION BY DepartmentType
                          ORDER BY CurrentEmployeeRating DESC NULLS LAST, EmpID) AS row_num
FROM emp
WINDOW w AS (PARTITION BY DepartmentType ORDER BY CurrentEmployeeRating DESC NULLS LAST)
ORDER BY DepartmentType ASC NULLS FIRST, CurrentEmployeeRating DESC NULLS LAST, EmpID
LIMIT 10
