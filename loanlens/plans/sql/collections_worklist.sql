-- uses: _dataset
, overdue AS (
    SELECT credito_id, count(*) AS cuotas_vencidas, sum(valor_cuota - valor_pagado) AS valor_vencido,
           min(fecha_vencimiento) AS vencida_desde
    FROM pagos_clean
    WHERE fecha_vencimiento < DATE '2026-04-30' AND valor_pagado * 100 < valor_cuota * 95
    GROUP BY credito_id
)
SELECT c.credito_id, c.cliente_id, o.cuotas_vencidas, o.valor_vencido, o.vencida_desde,
       DATE '2026-04-30' - o.vencida_desde AS dias_vencida,
       (SELECT count(DISTINCT e.evento_id) FROM eventos_app e
        WHERE e.cliente_id = c.cliente_id AND e.tipo_evento = 'pago_fallido'
          AND e.fecha_evento >= o.vencida_desde AND e.fecha_evento <= TIMESTAMP '2026-04-30') AS pagos_fallidos
FROM creditos c JOIN overdue o ON o.credito_id = c.credito_id
