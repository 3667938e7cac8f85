-- uses: _dataset
SELECT ocupacion, avg(mora_30) AS tasa_mora, count(*) AS n FROM dataset WHERE ocupacion IS NOT NULL GROUP BY ocupacion
