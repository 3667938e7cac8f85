-- uses: _dataset
, c AS (
    SELECT count(*) FILTER (WHERE mora_30 = 1 AND p >= 0.5) AS tp, count(*) FILTER (WHERE mora_30 = 0 AND p >= 0.5) AS fp,
           count(*) FILTER (WHERE mora_30 = 1 AND coalesce(p, 0) < 0.5) AS fn, count(*) FILTER (WHERE mora_30 = 0 AND coalesce(p, 0) < 0.5) AS tn
    FROM baseline
),
m AS (
    SELECT coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
           coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
           tn + fp AS s0, tp + fn AS s1, tp + tn + fp + fn AS n, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS acc
    FROM c
),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT '0' AS clase, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS soporte FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
