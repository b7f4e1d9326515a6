SELECT DepartmentType, count(CurrentEmployeeRating) AS rated,
       median(CurrentEmployeeRating)::DOUBLE AS median_rating
FROM emp GROUP BY DepartmentType
