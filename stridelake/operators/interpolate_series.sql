-- uses: _trend_in_processed, _trends
SELECT * FROM interp
