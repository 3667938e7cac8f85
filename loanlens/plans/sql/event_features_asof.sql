-- Range join written plainly: each credit with every earlier event of its borrower.
SELECT cr.credito_id,
       count(e.evento_id) AS total_eventos,
       date_sub('day', min(e.fecha_evento), max(e.fecha_evento)) + 1 AS dias_activo,
       count(*) FILTER (WHERE e.tipo_evento = 'login') AS logins,
       count(*) FILTER (WHERE e.tipo_evento = 'pago_iniciado') AS pagos_iniciados,
       count(*) FILTER (WHERE e.tipo_evento = 'pago_exitoso') AS pagos_exitosos,
       count(*) FILTER (WHERE e.tipo_evento = 'pago_fallido') AS pagos_fallidos,
       count(*) FILTER (WHERE e.tipo_evento = 'consulta_saldo') AS consultas_saldo,
       count(*) FILTER (WHERE e.tipo_evento = 'simulacion_credito') AS simulaciones_credito,
       count(*) FILTER (WHERE e.tipo_evento = 'solicitud_soporte') AS solicitudes_soporte,
       count(*) FILTER (WHERE e.resultado_evento = 'exitoso') / count(*) AS pct_exitosos,
       count(*) FILTER (WHERE e.resultado_evento = 'abandonado') / count(*) AS pct_abandonados,
       avg(e.duracion_sesion_seg) AS sesion_promedio_seg,
       coalesce(count(*) FILTER (WHERE e.tipo_evento = 'pago_exitoso')
                / nullif(count(*) FILTER (WHERE e.tipo_evento = 'pago_iniciado'), 0), 0) AS tasa_conversion_pago
FROM creditos cr
JOIN eventos_app e ON e.cliente_id = cr.cliente_id AND e.fecha_evento <= cr.fecha_desembolso
GROUP BY cr.credito_id
