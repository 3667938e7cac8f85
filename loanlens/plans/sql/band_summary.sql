-- uses: _dataset
SELECT banda_riesgo, count(*) AS n_creditos, avg(mora_30) AS tasa_real, avg(monto_credito) AS monto_promedio,
       avg(score_interno_originacion) AS score_promedio
FROM banded GROUP BY banda_riesgo
