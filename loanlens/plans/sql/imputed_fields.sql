-- uses: _dataset
, a AS (
    SELECT credito_id, [CASE WHEN monto_credito IS NULL THEN 'monto_credito' END, CASE WHEN plazo_meses IS NULL THEN 'plazo_meses' END,
        CASE WHEN tasa_interes_mensual IS NULL THEN 'tasa_interes_mensual' END, CASE WHEN valor_cuota_pactada IS NULL THEN 'valor_cuota_pactada' END,
        CASE WHEN score_interno_originacion IS NULL THEN 'score_interno_originacion' END, CASE WHEN relacion_cuota_ingreso IS NULL THEN 'relacion_cuota_ingreso' END,
        CASE WHEN tasa_outlier IS NULL THEN 'tasa_outlier' END, CASE WHEN edad IS NULL THEN 'edad' END, CASE WHEN estrato IS NULL THEN 'estrato' END,
        CASE WHEN ingreso_mensual_estimado IS NULL THEN 'ingreso_mensual_estimado' END, CASE WHEN score_externo IS NULL THEN 'score_externo' END,
        CASE WHEN numero_dependientes IS NULL THEN 'numero_dependientes' END, CASE WHEN score_externo_nulo IS NULL THEN 'score_externo_nulo' END,
        CASE WHEN edad_sospechosa IS NULL THEN 'edad_sospechosa' END, CASE WHEN total_eventos IS NULL THEN 'total_eventos' END,
        CASE WHEN logins IS NULL THEN 'logins' END, CASE WHEN pagos_fallidos IS NULL THEN 'pagos_fallidos' END,
        CASE WHEN pct_exitosos IS NULL THEN 'pct_exitosos' END, CASE WHEN pct_abandonados IS NULL THEN 'pct_abandonados' END,
        CASE WHEN solicitudes_soporte IS NULL THEN 'solicitudes_soporte' END, CASE WHEN sesion_promedio_seg IS NULL THEN 'sesion_promedio_seg' END,
        CASE WHEN tasa_conversion_pago IS NULL THEN 'tasa_conversion_pago' END,
        CASE WHEN producto_credito IS NULL THEN 'producto_credito' END, CASE WHEN canal_originacion IS NULL THEN 'canal_originacion' END,
        CASE WHEN politica_aprobacion IS NULL THEN 'politica_aprobacion' END, CASE WHEN genero IS NULL THEN 'genero' END,
        CASE WHEN nivel_educativo IS NULL THEN 'nivel_educativo' END, CASE WHEN ocupacion IS NULL THEN 'ocupacion' END,
        CASE WHEN canal_adquisicion IS NULL THEN 'canal_adquisicion' END, CASE WHEN tiene_producto_ahorro IS NULL THEN 'tiene_producto_ahorro' END,
        CASE WHEN dispositivo_principal IS NULL THEN 'dispositivo_principal' END] AS names
    FROM dataset
)
SELECT credito_id, CAST(31 - len(list_filter(names, lambda x: x IS NOT NULL)) AS INTEGER) AS campos_provistos,
       list_filter(names, lambda x: x IS NOT NULL)[1:5] AS campos_imputados
FROM a
