-- uses: _dataset
SELECT estrato, avg(mora_30) AS tasa_mora, count(*) AS n FROM dataset WHERE estrato IS NOT NULL GROUP BY estrato
