-- uses: _dataset
SELECT numero_cuota,
       avg(CASE WHEN dias_mora > 30 THEN 1.0 ELSE 0.0 END) AS pct_mora_30,
       avg(CASE WHEN estado_pago = 'Pagado' THEN 1.0 ELSE 0.0 END) AS pct_pagado,
       avg(CASE WHEN estado_pago = 'Parcial' THEN 1.0 ELSE 0.0 END) AS pct_parcial,
       avg(dias_mora) AS dias_mora_promedio,
       count(pago_id) AS n
FROM pagos_clean WHERE numero_cuota <= 12 GROUP BY numero_cuota
