WITH p AS (
    SELECT 'clientes' AS tabla, columna, nulos, (SELECT count(*) FROM clientes) AS filas
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clientes) ON COLUMNS(*) INTO NAME columna VALUE nulos)
    UNION ALL
    SELECT 'creditos', columna, nulos, (SELECT count(*) FROM creditos)
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM creditos) ON COLUMNS(*) INTO NAME columna VALUE nulos)
    UNION ALL
    SELECT 'pagos', columna, nulos, (SELECT count(*) FROM pagos)
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM pagos) ON COLUMNS(*) INTO NAME columna VALUE nulos)
    UNION ALL
    SELECT 'eventos_app', columna, nulos, (SELECT count(*) FROM eventos_app)
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM eventos_app) ON COLUMNS(*) INTO NAME columna VALUE nulos)
)
SELECT tabla, columna, nulos, round(100.0 * nulos / filas, 2) AS pct FROM p WHERE nulos > 0
