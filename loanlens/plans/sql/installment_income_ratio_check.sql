SELECT count(*) FILTER (WHERE relacion_cuota_ingreso > 1) AS n_mayor_1,
       count(*) FILTER (WHERE relacion_cuota_ingreso > 0.5) AS n_mayor_05,
       count(*) FILTER (WHERE relacion_cuota_ingreso < 0) AS n_negativo
FROM creditos
