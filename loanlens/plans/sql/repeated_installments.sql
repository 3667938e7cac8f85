SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY credito_id, numero_cuota) AS n_registros FROM pagos)
WHERE n_registros > 1
