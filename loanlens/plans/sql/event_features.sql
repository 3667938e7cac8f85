-- uses: _dataset
SELECT * FROM event_features
