SELECT GenderCode, total, attrited, CASE WHEN (total) = 0 THEN NULL ELSE (((100 * (attrited))::HUGEINT * 20 + (total)) // (2 * (total)::HUGEINT))::DOUBLE / 10 END AS attrition_pct
FROM (SELECT GenderCode, count(*) AS total, count(*) FILTER (WHERE EmployeeStatus ILIKE '%terminated%') AS attrited FROM emp GROUP BY GenderCode)
