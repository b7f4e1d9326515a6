SELECT attr AS attrited, CASE WHEN (n) = 0 THEN NULL ELSE (((100 * (attr))::HUGEINT * 200 + (n)) // (2 * (n)::HUGEINT))::DOUBLE / 100 END AS attrition_rate_pct, CASE WHEN (scnt) = 0 THEN NULL ELSE (((ssum)::HUGEINT * 200 + (scnt)) // (2 * (scnt)::HUGEINT))::DOUBLE / 100 END AS avg_satisfaction
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS attr FROM emp)
CROSS JOIN (SELECT sum(SatisfactionScore) AS ssum, count(SatisfactionScore) AS scnt FROM eng)
