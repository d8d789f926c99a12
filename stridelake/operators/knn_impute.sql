-- uses: _knn_in_metrics, _knn
SELECT athlete_id, activity_id, average_heartrate, max_heartrate, average_cadence, pace_min_per_km, moving_time, distance, total_elevation_gain FROM knn_out
