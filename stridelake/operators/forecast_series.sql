-- uses: _trend_in_processed, _trends
SELECT athlete_id, metric, step, week_start, value FROM forecast
