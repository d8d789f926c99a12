-- uses: _metrics
SELECT athlete_id, activity_id, pace_min_per_km, elevation_per_km, moving_efficiency, rest_ratio FROM metrics
