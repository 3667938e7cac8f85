-- uses: _dataset
SELECT mora_30, count(*) AS n, round(100.0 * count(*) / (SELECT count(*) FROM target), 2) AS pct
FROM target GROUP BY mora_30
