SELECT count(*) FILTER (WHERE edad < 18) AS n_menores, count(*) FILTER (WHERE edad > 80) AS n_mayores FROM clientes
