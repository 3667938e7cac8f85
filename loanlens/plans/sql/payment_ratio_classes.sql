WITH r AS (
    SELECT valor_pagado,
           CASE WHEN valor_cuota <> 0 THEN valor_pagado / valor_cuota
                WHEN valor_pagado > 0 THEN 'Infinity'::DOUBLE
                WHEN valor_pagado < 0 THEN '-Infinity'::DOUBLE END AS r
    FROM pagos
)
SELECT count(*) FILTER (WHERE r >= 0.95 AND r <= 1.05) AS n_completo,
       count(*) FILTER (WHERE r < 0.95) AS n_parcial,
       count(*) FILTER (WHERE r > 1.05) AS n_sobrepago,
       count(*) FILTER (WHERE valor_pagado = 0) AS n_sin_pago
FROM r
