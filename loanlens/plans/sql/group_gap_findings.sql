-- uses: _dataset
, m AS (
    SELECT avg(score_interno_originacion) FILTER (WHERE mora_30 = 0) AS s0,
           avg(score_interno_originacion) FILTER (WHERE mora_30 = 1) AS s1,
           avg(relacion_cuota_ingreso) FILTER (WHERE mora_30 = 0) AS r0,
           avg(relacion_cuota_ingreso) FILTER (WHERE mora_30 = 1) AS r1,
           avg(ingreso_mensual_estimado) FILTER (WHERE mora_30 = 0) AS i0,
           avg(ingreso_mensual_estimado) FILTER (WHERE mora_30 = 1) AS i1
    FROM dataset
)
SELECT s0 AS score_sin_mora, s1 AS score_con_mora, s0 - s1 AS brecha_score, (s0 - s1) / s0 AS brecha_score_rel,
       r0 AS rci_sin_mora, r1 AS rci_con_mora, (r1 - r0) / r0 AS brecha_rci_rel,
       i0 AS ingreso_sin_mora, i1 AS ingreso_con_mora, (i0 - i1) / i0 AS brecha_ingreso_rel
FROM m
