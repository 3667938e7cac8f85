-- uses: _dataset
, x AS (SELECT mora_30, CAST(max_dias_mora_6m AS DOUBLE) AS x FROM target WHERE max_dias_mora_6m IS NOT NULL),
r AS (SELECT mora_30, min(x) AS lo, (max(x) - min(x)) / 25.0 AS w FROM x GROUP BY mora_30),
b AS (
    SELECT x.mora_30, CASE WHEN r.w = 0 THEN 0 ELSE (SELECT max(b) FROM range(25) e(b) WHERE r.lo + b * r.w <= x.x) END::INTEGER AS bin, count(*) AS n
    FROM x JOIN r USING (mora_30) GROUP BY 1, 2
)
SELECT r.mora_30, g.bin::INTEGER AS bin, r.lo + g.bin * r.w AS desde, r.lo + (g.bin + 1) * r.w AS hasta, coalesce(b.n, 0) AS n
FROM r CROSS JOIN range(25) g(bin) LEFT JOIN b ON b.mora_30 = r.mora_30 AND b.bin = g.bin
