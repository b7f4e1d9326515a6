SELECT 'employees' AS table_name, (SELECT count(*) FROM emp) AS number_rows
UNION ALL SELECT 'engagement', (SELECT count(*) FROM eng)
UNION ALL SELECT 'training', (SELECT count(*) FROM trn)
UNION ALL SELECT 'recruitment', (SELECT count(*) FROM rec)
