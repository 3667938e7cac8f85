-- uses: _dataset
SELECT * FROM creditos_clean
