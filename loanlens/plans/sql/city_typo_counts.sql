SELECT ciudad, count(*) AS n FROM clientes
WHERE ciudad LIKE '%Bogot%' OR ciudad LIKE '%Barranquila%' OR ciudad LIKE '%Medellin %'
GROUP BY ciudad
