-- uses: _dataset
, ev AS (
    SELECT numero_cuota,
           avg(CASE WHEN estado_pago = 'Pagado' THEN 1.0 ELSE 0.0 END) AS pct_pagado,
           avg(CASE WHEN estado_pago = 'Parcial' THEN 1.0 ELSE 0.0 END) AS pct_parcial,
           avg(dias_mora) AS dias_mora_promedio
    FROM pagos_clean WHERE numero_cuota <= 12 GROUP BY numero_cuota
)
SELECT max(dias_mora_promedio) FILTER (WHERE numero_cuota = 1) AS dias_mora_cuota_1,
       avg(pct_pagado) AS pct_pagado_medio, avg(pct_parcial) AS pct_parcial_medio
FROM ev
