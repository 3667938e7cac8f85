-- uses: _dataset
SELECT credito_id, max_dias_mora_6m, cuotas_observadas, pct_pagadas_tiempo, n_cuotas_con_mora, mora_30 FROM target
