-- uses: _dataset
, l AS (
    UNPIVOT (SELECT mora_30, CAST(total_eventos AS DOUBLE) AS total_eventos, CAST(logins AS DOUBLE) AS logins,
                    CAST(pagos_fallidos AS DOUBLE) AS pagos_fallidos, pct_exitosos, tasa_conversion_pago FROM dataset)
    ON total_eventos, logins, pagos_fallidos, pct_exitosos, tasa_conversion_pago INTO NAME variable VALUE v
)
SELECT variable, avg(v) FILTER (WHERE mora_30 = 0) AS sin_mora, avg(v) FILTER (WHERE mora_30 = 1) AS con_mora
FROM l GROUP BY variable
