SELECT EmployeeStatus, count(*) AS employees FROM emp
WHERE EmployeeStatus IS NULL OR EmployeeStatus NOT IN
      ('Active', 'Voluntarily Terminated', 'Terminated for Cause', 'Terminated', 'Leave of Absence', 'Future Start')
GROUP BY EmployeeStatus
