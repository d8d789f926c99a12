-- uses: _metrics
SELECT * FROM max_hr
