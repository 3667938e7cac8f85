-- uses: _dataset
, pairs AS (
    SELECT a.estado_pago AS estado_desde, b.estado_pago AS estado_hacia
    FROM pagos_clean a JOIN pagos_clean b ON a.credito_id = b.credito_id AND b.numero_cuota = a.numero_cuota + 1
)
SELECT estado_desde, estado_hacia, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY estado_desde) AS pct
FROM pairs GROUP BY estado_desde, estado_hacia
