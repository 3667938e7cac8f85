-- uses: _dataset
, month_ends AS (
    SELECT last_day(m) AS fecha
    FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(fecha_desembolso) FROM creditos))::TIMESTAMP,
                                        TIMESTAMP '2026-04-30', INTERVAL 1 MONTH)) AS m)
    WHERE last_day(m) <= DATE '2026-04-30'
),
installments AS (
    SELECT d.fecha, p.credito_id,
           count(*) FILTER (WHERE p.fecha_pago <= d.fecha) AS settled,
           coalesce(bool_or((p.fecha_pago IS NULL OR p.fecha_pago > d.fecha) AND d.fecha - p.fecha_vencimiento > 30), false) AS late
    FROM month_ends d CROSS JOIN pagos_clean p
    GROUP BY d.fecha, p.credito_id
),
open_credits AS (
    SELECT d.fecha, c.monto_credito, coalesce(i.late, false) AS late
    FROM month_ends d
    JOIN creditos c ON CAST(c.fecha_desembolso AS DATE) <= d.fecha
    LEFT JOIN installments i ON i.credito_id = c.credito_id AND i.fecha = d.fecha
    WHERE coalesce(i.settled, 0) < c.plazo_meses
)
SELECT d.fecha, count(o.monto_credito) AS creditos_vigentes, coalesce(sum(o.monto_credito), 0) AS exposicion,
       count(o.monto_credito) FILTER (WHERE o.late) AS creditos_mora_30,
       coalesce(sum(o.monto_credito) FILTER (WHERE o.late), 0) AS exposicion_mora_30,
       coalesce(sum(o.monto_credito) FILTER (WHERE o.late), 0) / nullif(sum(o.monto_credito), 0) AS pct_mora_30
FROM month_ends d LEFT JOIN open_credits o ON o.fecha = d.fecha
GROUP BY d.fecha
