-- uses: _dataset
SELECT pago_id, credito_id, cliente_id, numero_cuota, fecha_vencimiento, fecha_pago, dias_mora,
       estado_pago, valor_cuota, valor_pagado, medio_pago
FROM pagos_clean
