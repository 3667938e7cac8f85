-- uses: _dataset
SELECT * FROM raw_label
