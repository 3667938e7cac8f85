SELECT pago_id, credito_id, numero_cuota, fecha_vencimiento, fecha_pago, dias_mora, estado_pago, valor_cuota, valor_pagado,
       sum(dias_mora) OVER w AS mora_acumulada,
       max(dias_mora) OVER w AS max_mora_hasta_cuota,
       count(CASE WHEN dias_mora > 0 THEN 1 END) OVER w AS cuotas_con_mora_acumuladas
FROM pagos
WINDOW w AS (PARTITION BY credito_id ORDER BY numero_cuota, pago_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
