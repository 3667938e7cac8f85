-- uses: _dataset
SELECT avg(mora_30) FILTER (WHERE score_interno_originacion < 790) AS tasa_score_bajo,
       avg(mora_30) FILTER (WHERE score_interno_originacion >= 790) AS tasa_score_alto,
       avg(mora_30) FILTER (WHERE relacion_cuota_ingreso > 0.35) AS tasa_rci_alta,
       avg(mora_30) FILTER (WHERE relacion_cuota_ingreso <= 0.35) AS tasa_rci_baja
FROM dataset
