SELECT 'clientes' AS tabla, (SELECT count(*) FROM clientes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clientes)) AS duplicados
UNION ALL SELECT 'creditos', (SELECT count(*) FROM creditos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM creditos))
UNION ALL SELECT 'pagos', (SELECT count(*) FROM pagos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pagos))
UNION ALL SELECT 'eventos_app', (SELECT count(*) FROM eventos_app) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eventos_app))
