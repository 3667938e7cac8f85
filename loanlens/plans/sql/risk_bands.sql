-- uses: _dataset
SELECT credito_id, p, banda_riesgo, CAST(round_even((1 - p) * 1000, 0) AS INTEGER) AS score_riesgo FROM banded
