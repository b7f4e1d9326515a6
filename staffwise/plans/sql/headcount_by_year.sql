WITH spells AS (
    SELECT StartDate, CASE WHEN ExitDate <= DATE '2025-01-01' THEN ExitDate END AS ExitDate FROM emp
    WHERE StartDate <= DATE '2025-01-01' AND (ExitDate IS NULL OR ExitDate >= StartDate)
)
SELECT year, hires, exits, headcount_start, headcount_end, hires - exits AS net_change,
       CASE WHEN headcount_start + headcount_end = 0 THEN NULL
            ELSE sign(headcount_start + headcount_end)
                 * ((200 * exits::HUGEINT * 20 + abs(headcount_start + headcount_end)) // (2 * abs(headcount_start + headcount_end)::HUGEINT))::DOUBLE / 10 END AS turnover_pct
FROM (
    SELECT year, hires, exits, headcount_end, headcount_end - hires + exits AS headcount_start
    FROM (
        SELECT y.year, coalesce(h.n, 0) AS hires, coalesce(x.n, 0) AS exits,
               sum(coalesce(h.n, 0) - coalesce(x.n, 0)) OVER (ORDER BY y.year) AS headcount_end
        FROM (
            SELECT unnest(generate_series(lo, hi)) AS year
            FROM (SELECT min(yr) AS lo, max(yr) AS hi FROM (
                SELECT year(StartDate) AS yr FROM spells UNION ALL SELECT year(ExitDate) FROM spells
            ) a WHERE yr IS NOT NULL) b
        ) y
        LEFT JOIN (SELECT year(StartDate) AS year, count(*) AS n FROM spells GROUP BY 1) h ON h.year = y.year
        LEFT JOIN (SELECT year(ExitDate) AS year, count(*) AS n FROM spells WHERE ExitDate IS NOT NULL GROUP BY 1) x ON x.year = y.year
    ) c
) d
