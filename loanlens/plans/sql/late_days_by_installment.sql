-- uses: _dataset
SELECT numero_cuota, avg(dias_mora) AS dias_mora_promedio, count(*) AS n
FROM pagos_clean WHERE numero_cuota IS NOT NULL GROUP BY numero_cuota
