SELECT 'employees' AS table_name, (SELECT count(*) FROM employees) AS number_rows
UNION ALL SELECT 'engagement', (SELECT count(*) FROM engagement)
UNION ALL SELECT 'training', (SELECT count(*) FROM training)
UNION ALL SELECT 'recruitment', (SELECT count(*) FROM recruitment)
