WITH x AS (
    SELECT least(greatest(relacion_cuota_ingreso, 0), 0.6) AS x FROM creditos WHERE relacion_cuota_ingreso IS NOT NULL
),
r AS (SELECT min(x) AS lo, (max(x) - min(x)) / 30.0 AS w FROM x),
b AS (
    SELECT CASE WHEN r.w = 0 THEN 0 ELSE (SELECT max(b) FROM range(30) e(b) WHERE r.lo + b * r.w <= x.x) END::INTEGER AS bin, count(*) AS n
    FROM x, r GROUP BY 1
)
SELECT g.bin::INTEGER AS bin, r.lo + g.bin * r.w AS desde, r.lo + (g.bin + 1) * r.w AS hasta, coalesce(b.n, 0) AS n
FROM range(30) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
