-- Shared definitions: deduplicated installments, labels, cleaned tables,
-- event features and the analytic dataset.
WITH pagos_clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY credito_id, numero_cuota ORDER BY valor_pagado DESC NULLS LAST, pago_id) AS rn
        FROM pagos)
    WHERE rn = 1
),
target AS (
    SELECT credito_id,
           max(dias_mora) AS max_dias_mora_6m,
           count(numero_cuota) AS cuotas_observadas,
           avg(CASE WHEN estado_pago = 'Pagado' THEN 1.0 ELSE 0.0 END) AS pct_pagadas_tiempo,
           count(*) FILTER (WHERE dias_mora > 0) AS n_cuotas_con_mora,
           CASE WHEN max(dias_mora) > 30 THEN 1 ELSE 0 END AS mora_30
    FROM pagos_clean
    WHERE numero_cuota <= 6 AND credito_id IS NOT NULL
    GROUP BY credito_id
    HAVING count(numero_cuota) >= 3
),
occ AS (
    SELECT ocupacion, median(ingreso_mensual_estimado) AS m
    FROM clientes WHERE ocupacion IS NOT NULL GROUP BY ocupacion
),
cl1 AS (
    SELECT c.*,
           CASE WHEN c.ocupacion IS NULL THEN NULL
                ELSE coalesce(CAST(c.ingreso_mensual_estimado AS DOUBLE), occ.m) END AS ing1
    FROM clientes c LEFT JOIN occ ON c.ocupacion = occ.ocupacion
),
clientes_clean AS (
    SELECT cliente_id, email_hash, fecha_registro,
           CASE ciudad WHEN 'Bogot' THEN 'Bogotá' WHEN 'Barranquila' THEN 'Barranquilla'
                       WHEN 'Medellin ' THEN 'Medellín' ELSE ciudad END AS ciudad,
           edad, genero, estrato, nivel_educativo, ocupacion,
           coalesce(ing1, (SELECT median(ing1) FROM cl1)) AS ingreso_mensual_estimado,
           canal_adquisicion,
           coalesce(CAST(score_externo AS DOUBLE), (SELECT median(score_externo) FROM clientes)) AS score_externo,
           tiene_producto_ahorro, numero_dependientes, dispositivo_principal,
           CASE WHEN score_externo IS NULL THEN 1 ELSE 0 END AS score_externo_nulo,
           CASE WHEN edad < 18 OR edad > 80 THEN 1 ELSE 0 END AS edad_sospechosa
    FROM cl1
),
creditos_clean AS (
    SELECT credito_id, cliente_id, fecha_desembolso,
           coalesce(producto_credito, 'Desconocido') AS producto_credito,
           monto_credito, plazo_meses, tasa_interes_mensual, valor_cuota_pactada,
           canal_originacion, score_interno_originacion,
           CASE WHEN relacion_cuota_ingreso < 0
                THEN (SELECT median(relacion_cuota_ingreso) FROM creditos WHERE relacion_cuota_ingreso >= 0)
                ELSE relacion_cuota_ingreso END AS relacion_cuota_ingreso,
           politica_aprobacion, estado_credito_operativo,
           CASE WHEN tasa_interes_mensual > 0.10 THEN 1 ELSE 0 END AS tasa_outlier
    FROM creditos
),
event_features AS (
    SELECT cliente_id,
           count(evento_id) AS total_eventos,
           date_sub('day', min(fecha_evento), max(fecha_evento)) + 1 AS dias_activo,
           count(*) FILTER (WHERE tipo_evento = 'login') AS logins,
           count(*) FILTER (WHERE tipo_evento = 'pago_iniciado') AS pagos_iniciados,
           count(*) FILTER (WHERE tipo_evento = 'pago_exitoso') AS pagos_exitosos,
           count(*) FILTER (WHERE tipo_evento = 'pago_fallido') AS pagos_fallidos,
           count(*) FILTER (WHERE tipo_evento = 'consulta_saldo') AS consultas_saldo,
           count(*) FILTER (WHERE tipo_evento = 'simulacion_credito') AS simulaciones_credito,
           count(*) FILTER (WHERE tipo_evento = 'solicitud_soporte') AS solicitudes_soporte,
           count(*) FILTER (WHERE resultado_evento = 'exitoso') / count(*) AS pct_exitosos,
           count(*) FILTER (WHERE resultado_evento = 'abandonado') / count(*) AS pct_abandonados,
           avg(duracion_sesion_seg) AS sesion_promedio_seg,
           coalesce(count(*) FILTER (WHERE tipo_evento = 'pago_exitoso')
                    / nullif(count(*) FILTER (WHERE tipo_evento = 'pago_iniciado'), 0), 0) AS tasa_conversion_pago
    FROM eventos_app
    WHERE fecha_evento <= TIMESTAMP '2026-04-30 00:00:00' AND cliente_id IS NOT NULL
    GROUP BY cliente_id
),
dataset AS (
    SELECT cr.*, t.mora_30, t.max_dias_mora_6m, t.pct_pagadas_tiempo, t.n_cuotas_con_mora,
           c.edad, c.genero, c.estrato, c.nivel_educativo, c.ocupacion, c.ingreso_mensual_estimado,
           c.score_externo, c.canal_adquisicion, c.tiene_producto_ahorro, c.numero_dependientes,
           c.dispositivo_principal, c.score_externo_nulo, c.edad_sospechosa,
           coalesce(e.total_eventos, 0) AS total_eventos, coalesce(e.dias_activo, 0) AS dias_activo,
           coalesce(e.logins, 0) AS logins, coalesce(e.pagos_iniciados, 0) AS pagos_iniciados,
           coalesce(e.pagos_exitosos, 0) AS pagos_exitosos, coalesce(e.pagos_fallidos, 0) AS pagos_fallidos,
           coalesce(e.consultas_saldo, 0) AS consultas_saldo,
           coalesce(e.simulaciones_credito, 0) AS simulaciones_credito,
           coalesce(e.solicitudes_soporte, 0) AS solicitudes_soporte,
           coalesce(e.pct_exitosos, 0) AS pct_exitosos, coalesce(e.pct_abandonados, 0) AS pct_abandonados,
           coalesce(e.sesion_promedio_seg, 0) AS sesion_promedio_seg,
           coalesce(e.tasa_conversion_pago, 0) AS tasa_conversion_pago
    FROM creditos_clean cr
    JOIN target t ON cr.credito_id = t.credito_id
    LEFT JOIN clientes_clean c ON cr.cliente_id = c.cliente_id
    LEFT JOIN event_features e ON cr.cliente_id = e.cliente_id
),
raw_label AS (
    SELECT credito_id, max(dias_mora) AS max_dias_mora_6m, count(*) AS cuotas_observadas,
           round(count(*) FILTER (WHERE estado_pago = 'Pagado') / count(*), 4) AS pct_pagadas_a_tiempo,
           CASE WHEN max(dias_mora) > 30 THEN 1 ELSE 0 END AS mora_30
    FROM pagos WHERE numero_cuota <= 6
    GROUP BY credito_id HAVING count(*) >= 3
),
baseline AS (
    SELECT d.*, CASE WHEN score_interno_originacion IS NOT NULL
                     THEN least(greatest((950 - score_interno_originacion) / 250.0, 0), 1) END AS p
    FROM dataset d
),
banded AS (
    SELECT b.*,
           CASE WHEN p >= 0 AND p <= 0.15 THEN 'Bajo'
                WHEN p >= 0.15 AND p <= 0.35 THEN 'Medio'
                WHEN p >= 0.35 AND p <= 0.60 THEN 'Alto'
                ELSE 'Muy alto' END AS banda_riesgo
    FROM baseline b
)
