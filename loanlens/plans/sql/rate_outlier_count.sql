SELECT count(*) FILTER (WHERE tasa_interes_mensual > 0.10) AS n_outlier FROM creditos
