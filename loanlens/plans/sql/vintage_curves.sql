-- uses: _dataset
, mature AS (
    SELECT p.credito_id, p.numero_cuota, coalesce(p.dias_mora > 30, false) AS late,
           CAST(date_trunc('month', c.fecha_desembolso) AS DATE) AS mes_desembolso
    FROM pagos_clean p JOIN creditos c ON p.credito_id = c.credito_id
    WHERE p.fecha_vencimiento < DATE '2026-04-30' - 30
),
sizes AS (
    SELECT CAST(date_trunc('month', fecha_desembolso) AS DATE) AS mes_desembolso, count(*) AS creditos_mes
    FROM creditos GROUP BY 1
)
SELECT m.mes_desembolso, m.numero_cuota, s.creditos_mes, count(*) AS n,
       avg(CASE WHEN m.late THEN 1.0 ELSE 0.0 END) AS pct_mora,
       avg(CASE WHEN EXISTS (SELECT 1 FROM mature e WHERE e.credito_id = m.credito_id
                             AND e.numero_cuota <= m.numero_cuota AND e.late) THEN 1.0 ELSE 0.0 END) AS pct_mora_acumulada
FROM mature m JOIN sizes s ON m.mes_desembolso = s.mes_desembolso
GROUP BY m.mes_desembolso, m.numero_cuota, s.creditos_mes
