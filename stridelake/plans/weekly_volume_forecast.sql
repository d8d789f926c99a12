-- uses: _trend_in_volume, _trends
SELECT * FROM trend_report
