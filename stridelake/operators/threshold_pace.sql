-- uses: _metrics
SELECT * FROM threshold
