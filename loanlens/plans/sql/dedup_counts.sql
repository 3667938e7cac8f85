SELECT count(*) AS antes,
       (SELECT count(*) FROM (SELECT DISTINCT credito_id, numero_cuota FROM pagos)) AS despues,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT credito_id, numero_cuota FROM pagos)) AS eliminados
FROM pagos
