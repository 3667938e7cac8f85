SELECT CAST(date_trunc('month', fecha_desembolso) AS DATE) AS mes_desembolso,
       count(*) AS creditos_desembolsados, sum(monto_credito) AS monto_desembolsado,
       avg(score_interno_originacion) AS score_promedio,
       count(*) FILTER (WHERE estado_credito_operativo IN ('Mora moderada', 'Mora severa')) AS en_mora,
       round(100.0 * count(*) FILTER (WHERE estado_credito_operativo IN ('Mora moderada', 'Mora severa')) / count(*), 2) AS pct_mora_operativa
FROM creditos GROUP BY 1
