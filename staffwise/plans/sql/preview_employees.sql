SELECT EmpID, DepartmentType, EmployeeStatus, StartDate, ExitDate, DOB, PerformanceScore, CurrentEmployeeRating
FROM emp ORDER BY EmpID LIMIT 20
