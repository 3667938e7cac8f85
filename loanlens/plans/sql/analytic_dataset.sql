-- uses: _dataset
SELECT * FROM dataset
