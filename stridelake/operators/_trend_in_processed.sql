-- uses: _weekly
-- Trend series input: the four weekly metrics of processed rows.
trend_series_in AS (
  SELECT athlete_id, week_start, m.metric AS metric, m.value AS value FROM (
    SELECT athlete_id, week_start, unnest([{'metric': 'distance', 'value': distance_km}, {'metric': 'pace', 'value': pace_s_per_km},
                                           {'metric': 'heartrate', 'value': heartrate}, {'metric': 'elevation', 'value': elevation_m}]) AS m
    FROM weekly_trends)
)
