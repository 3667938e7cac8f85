-- uses: _dataset
SELECT count(*) AS filas, 44 AS columnas, avg(mora_30) AS tasa_mora,
       (SELECT sum(n) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM dataset) ON COLUMNS(*) INTO NAME c VALUE n)) AS nulos_restantes
FROM dataset
