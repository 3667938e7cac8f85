SELECT cliente_id, email_hash, fecha_registro, n_compartido FROM (
    SELECT *, count(*) OVER (PARTITION BY email_hash) AS n_compartido FROM clientes)
WHERE n_compartido > 1
