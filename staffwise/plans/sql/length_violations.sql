-- Declared column widths, in characters, of the clean tables.
SELECT 'employees' AS table_name, 'DepartmentType' AS column_name, DepartmentType AS value, length(DepartmentType)::INT AS value_length,
       60::INT AS max_length, count(*) AS rows
FROM emp WHERE length(DepartmentType) > 60 GROUP BY DepartmentType
UNION ALL
SELECT 'employees' AS table_name, 'PayZone' AS column_name, PayZone AS value, length(PayZone)::INT AS value_length,
       10::INT AS max_length, count(*) AS rows
FROM emp WHERE length(PayZone) > 10 GROUP BY PayZone
UNION ALL
SELECT 'employees' AS table_name, 'EmployeeStatus' AS column_name, EmployeeStatus AS value, length(EmployeeStatus)::INT AS value_length,
       40::INT AS max_length, count(*) AS rows
FROM emp WHERE length(EmployeeStatus) > 40 GROUP BY EmployeeStatus
UNION ALL
SELECT 'employees' AS table_name, 'PerformanceScore' AS column_name, PerformanceScore AS value, length(PerformanceScore)::INT AS value_length,
       30::INT AS max_length, count(*) AS rows
FROM emp WHERE length(PerformanceScore) > 30 GROUP BY PerformanceScore
UNION ALL
SELECT 'training' AS table_name, 'TrainingProgramName' AS column_name, TrainingProgramName AS value, length(TrainingProgramName)::INT AS value_length,
       100::INT AS max_length, count(*) AS rows
FROM trn WHERE length(TrainingProgramName) > 100 GROUP BY TrainingProgramName
UNION ALL
SELECT 'training' AS table_name, 'TrainingType' AS column_name, TrainingType AS value, length(TrainingType)::INT AS value_length,
       20::INT AS max_length, count(*) AS rows
FROM trn WHERE length(TrainingType) > 20 GROUP BY TrainingType
UNION ALL
SELECT 'training' AS table_name, 'TrainingOutcome' AS column_name, TrainingOutcome AS value, length(TrainingOutcome)::INT AS value_length,
       20::INT AS max_length, count(*) AS rows
FROM trn WHERE length(TrainingOutcome) > 20 GROUP BY TrainingOutcome
UNION ALL
SELECT 'recruitment' AS table_name, 'FirstName' AS column_name, FirstName AS value, length(FirstName)::INT AS value_length,
       60::INT AS max_length, count(*) AS rows
FROM rec WHERE length(FirstName) > 60 GROUP BY FirstName
UNION ALL
SELECT 'recruitment' AS table_name, 'LastName' AS column_name, LastName AS value, length(LastName)::INT AS value_length,
       60::INT AS max_length, count(*) AS rows
FROM rec WHERE length(LastName) > 60 GROUP BY LastName
UNION ALL
SELECT 'recruitment' AS table_name, 'PhoneNumber' AS column_name, PhoneNumber AS value, length(PhoneNumber)::INT AS value_length,
       30::INT AS max_length, count(*) AS rows
FROM rec WHERE length(PhoneNumber) > 30 GROUP BY PhoneNumber
UNION ALL
SELECT 'recruitment' AS table_name, 'ZipCode' AS column_name, ZipCode AS value, length(ZipCode)::INT AS value_length,
       10::INT AS max_length, count(*) AS rows
FROM rec WHERE length(ZipCode) > 10 GROUP BY ZipCode
UNION ALL
SELECT 'recruitment' AS table_name, 'EducationLevel' AS column_name, EducationLevel AS value, length(EducationLevel)::INT AS value_length,
       40::INT AS max_length, count(*) AS rows
FROM rec WHERE length(EducationLevel) > 40 GROUP BY EducationLevel
UNION ALL
SELECT 'recruitment' AS table_name, 'JobTitle' AS column_name, JobTitle AS value, length(JobTitle)::INT AS value_length,
       120::INT AS max_length, count(*) AS rows
FROM rec WHERE length(JobTitle) > 120 GROUP BY JobTitle
UNION ALL
SELECT 'recruitment' AS table_name, 'Status' AS column_name, Status AS value, length(Status)::INT AS value_length,
       30::INT AS max_length, count(*) AS rows
FROM rec WHERE length(Status) > 30 GROUP BY Status
