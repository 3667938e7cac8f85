-- uses: _dataset
, seg AS (
    SELECT canal_originacion, producto_credito, avg(mora_30) AS tasa_mora, count(*) AS n
    FROM dataset WHERE canal_originacion IS NOT NULL AND producto_credito IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY tasa_mora DESC, canal_originacion, producto_credito) AS INTEGER) AS rango,
       canal_originacion, producto_credito, tasa_mora, n
FROM seg
ORDER BY tasa_mora DESC, canal_originacion, producto_credito
LIMIT 10
