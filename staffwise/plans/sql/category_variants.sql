SELECT 'employees' AS table_name, 'EmployeeStatus' AS column_name, employee_status AS raw_value,
       CASE lower(trim(employee_status))
            WHEN 'active' THEN 'Active' WHEN 'voluntarily terminated' THEN 'Voluntarily Terminated'
            WHEN 'terminated for cause' THEN 'Terminated for Cause' WHEN 'terminated' THEN 'Terminated'
            WHEN 'leave of absence' THEN 'Leave of Absence' WHEN 'future start' THEN 'Future Start'
            ELSE trim(employee_status) END AS canonical,
       count(*) AS rows
FROM emp_rows WHERE employee_status IS NOT NULL GROUP BY employee_status
UNION ALL
SELECT 'employees', 'DepartmentType', r.department_type, coalesce(any_value(c.canonical), trim(r.department_type)), count(*)
FROM emp_rows r LEFT JOIN dept_canon c ON c.raw_value = trim(r.department_type)
WHERE r.department_type IS NOT NULL GROUP BY r.department_type
UNION ALL
SELECT 'training', 'TrainingOutcome', training_outcome,
       CASE lower(trim(training_outcome)) WHEN 'passed' THEN 'Passed' WHEN 'completed' THEN 'Completed'
            WHEN 'failed' THEN 'Failed' WHEN 'incomplete' THEN 'Incomplete'
            ELSE trim(training_outcome) END,
       count(*)
FROM (SELECT DISTINCT * FROM training) WHERE training_outcome IS NOT NULL GROUP BY training_outcome
UNION ALL
SELECT 'training', 'TrainingType', training_type,
       CASE lower(trim(training_type)) WHEN 'internal' THEN 'Internal' WHEN 'external' THEN 'External'
            ELSE trim(training_type) END,
       count(*)
FROM (SELECT DISTINCT * FROM training) WHERE training_type IS NOT NULL GROUP BY training_type
