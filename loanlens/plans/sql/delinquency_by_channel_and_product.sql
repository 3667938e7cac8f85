-- uses: _dataset
SELECT 'canal_originacion' AS dimension, canal_originacion AS valor, count(*) AS n, avg(mora_30) AS tasa_mora
FROM dataset GROUP BY canal_originacion
UNION ALL
SELECT 'producto_credito', producto_credito, count(*), avg(mora_30) FROM dataset GROUP BY producto_credito
