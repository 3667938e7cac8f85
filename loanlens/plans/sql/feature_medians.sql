-- uses: _dataset
, num AS (
    UNPIVOT (SELECT CAST(COLUMNS(['monto_credito', 'plazo_meses', 'tasa_interes_mensual', 'valor_cuota_pactada',
        'score_interno_originacion', 'relacion_cuota_ingreso', 'tasa_outlier', 'edad', 'estrato',
        'ingreso_mensual_estimado', 'score_externo', 'numero_dependientes', 'score_externo_nulo', 'edad_sospechosa',
        'total_eventos', 'logins', 'pagos_fallidos', 'pct_exitosos', 'pct_abandonados', 'solicitudes_soporte',
        'sesion_promedio_seg', 'tasa_conversion_pago']) AS DOUBLE) FROM dataset)
    ON COLUMNS(*) INTO NAME variable VALUE v
),
t AS (
    SELECT coalesce(producto_credito, 'nan') AS producto_credito, coalesce(canal_originacion, 'nan') AS canal_originacion,
           coalesce(politica_aprobacion, 'nan') AS politica_aprobacion, coalesce(genero, 'nan') AS genero,
           coalesce(nivel_educativo, 'nan') AS nivel_educativo, coalesce(ocupacion, 'nan') AS ocupacion,
           coalesce(canal_adquisicion, 'nan') AS canal_adquisicion,
           coalesce(CASE WHEN tiene_producto_ahorro THEN 'True' WHEN NOT tiene_producto_ahorro THEN 'False' END, 'nan') AS tiene_producto_ahorro,
           coalesce(dispositivo_principal, 'nan') AS dispositivo_principal
    FROM dataset
),
l AS (UNPIVOT t ON COLUMNS(*) INTO NAME variable VALUE valor),
coded AS (SELECT variable, dense_rank() OVER (PARTITION BY variable ORDER BY valor COLLATE "C") - 1 AS v FROM l)
SELECT variable, median(v) AS mediana FROM num GROUP BY variable
UNION ALL
SELECT variable, median(CAST(v AS DOUBLE)) FROM coded GROUP BY variable
