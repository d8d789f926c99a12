-- uses: _trend_in_processed, _trends
SELECT * FROM trend_report
