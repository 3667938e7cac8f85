-- uses: _dataset
, s AS (SELECT p, mora_30 FROM baseline WHERE p IS NOT NULL AND mora_30 IN (0, 1)),
pos AS (SELECT p FROM s WHERE mora_30 = 1),
neg AS (SELECT p FROM s WHERE mora_30 = 0)
SELECT (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) FROM pos, neg)
         / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) AS auc,
       (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg
