-- uses: _dataset
SELECT count(*) AS total_creditos, avg(mora_30) AS tasa_mora, sum(monto_credito) AS monto_total,
       avg(score_interno_originacion) AS score_promedio
FROM dataset
