SELECT DISTINCT DepartmentType FROM emp
