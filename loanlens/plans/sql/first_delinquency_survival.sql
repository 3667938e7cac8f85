-- uses: _dataset
, mature AS (
    SELECT credito_id, numero_cuota, coalesce(dias_mora > 30, false) AS late
    FROM pagos_clean WHERE fecha_vencimiento < DATE '2026-04-30' - 30
),
exits AS (
    SELECT c.producto_credito, m.credito_id, bool_or(late) AS late,
           coalesce(min(numero_cuota) FILTER (WHERE late), max(numero_cuota)) AS numero_cuota
    FROM mature m JOIN creditos_clean c ON m.credito_id = c.credito_id
    GROUP BY c.producto_credito, m.credito_id
),
steps AS (
    SELECT e.producto_credito, e.numero_cuota, count(*) FILTER (WHERE late) AS n_mora,
           (SELECT count(*) FROM exits r WHERE r.producto_credito = e.producto_credito AND r.numero_cuota >= e.numero_cuota) AS n_riesgo
    FROM exits e GROUP BY e.producto_credito, e.numero_cuota
)
SELECT producto_credito, numero_cuota, n_riesgo, n_mora,
       (SELECT product(1 - CAST(p.n_mora AS DOUBLE) / p.n_riesgo) FROM steps p
        WHERE p.producto_credito = s.producto_credito AND p.numero_cuota <= s.numero_cuota) AS supervivencia
FROM steps s
