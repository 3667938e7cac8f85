-- uses: _dataset
SELECT credito_id, cliente_id, canal_originacion, producto_credito, banda_riesgo, p, monto_credito,
       score_interno_originacion, mora_30
FROM banded
