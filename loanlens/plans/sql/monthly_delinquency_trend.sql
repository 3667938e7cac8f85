-- uses: _dataset
SELECT CAST(date_trunc('month', fecha_desembolso) AS DATE) AS mes, count(*) AS n, avg(mora_30) AS tasa_mora,
       sum(monto_credito) AS monto
FROM dataset GROUP BY 1
