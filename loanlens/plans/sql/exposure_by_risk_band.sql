-- uses: _dataset
SELECT banda_riesgo, sum(monto_credito) AS exposicion, count(*) AS n, avg(mora_30) AS tasa_mora,
       100.0 * sum(monto_credito) / (SELECT sum(monto_credito) FROM banded) AS pct_exposicion
FROM banded GROUP BY banda_riesgo
