SELECT 'ingreso_mensual_estimado' AS campo, count(*) FILTER (WHERE ingreso_mensual_estimado IS NULL) AS n FROM clientes
UNION ALL SELECT 'score_externo', count(*) FILTER (WHERE score_externo IS NULL) FROM clientes
UNION ALL SELECT 'producto_credito', count(*) FILTER (WHERE producto_credito IS NULL) FROM creditos
UNION ALL SELECT 'medio_pago', count(*) FILTER (WHERE medio_pago IS NULL) FROM pagos
