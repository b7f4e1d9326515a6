SELECT 'employees' AS table_name, 'StartDate' AS column_name, count(*) AS total, count(StartDate) AS converted,
       count(*) - count(StartDate) AS failed FROM emp
UNION ALL SELECT 'employees', 'ExitDate', count(*), count(ExitDate), count(*) - count(ExitDate) FROM emp
UNION ALL SELECT 'employees', 'DOB', count(*), count(DOB), count(*) - count(DOB) FROM emp
UNION ALL SELECT 'training', 'TrainingDate', count(*), count(TrainingDate), count(*) - count(TrainingDate) FROM trn
UNION ALL SELECT 'recruitment', 'ApplicationDate', count(*), count(ApplicationDate), count(*) - count(ApplicationDate) FROM rec
UNION ALL SELECT 'recruitment', 'DateOfBirth', count(*), count(DateOfBirth), count(*) - count(DateOfBirth) FROM rec
