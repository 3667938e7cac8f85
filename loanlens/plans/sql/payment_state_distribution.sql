SELECT estado_pago, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM pagos) AS pct FROM pagos GROUP BY estado_pago
