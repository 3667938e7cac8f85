-- uses: _dataset
SELECT avg(mora_30) AS tasa_mora, count(*) AS n FROM dataset
WHERE canal_originacion = 'Aliado' AND producto_credito = 'Microcrédito'
