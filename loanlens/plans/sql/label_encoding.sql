-- uses: _dataset
, t AS (
    SELECT coalesce(producto_credito, 'nan') AS producto_credito, coalesce(canal_originacion, 'nan') AS canal_originacion,
           coalesce(politica_aprobacion, 'nan') AS politica_aprobacion, coalesce(genero, 'nan') AS genero,
           coalesce(nivel_educativo, 'nan') AS nivel_educativo, coalesce(ocupacion, 'nan') AS ocupacion,
           coalesce(canal_adquisicion, 'nan') AS canal_adquisicion,
           coalesce(CASE WHEN tiene_producto_ahorro THEN 'True' WHEN NOT tiene_producto_ahorro THEN 'False' END, 'nan') AS tiene_producto_ahorro,
           coalesce(dispositivo_principal, 'nan') AS dispositivo_principal
    FROM dataset
),
l AS (UNPIVOT t ON COLUMNS(*) INTO NAME variable VALUE valor),
c AS (SELECT variable, valor, count(*) AS n FROM l GROUP BY 1, 2)
SELECT variable, valor, CAST(dense_rank() OVER (PARTITION BY variable ORDER BY valor COLLATE "C") - 1 AS INTEGER) AS codigo, n FROM c
