-- uses: _knn_in_processed, _knn
-- The processed store: imputed, rolled, weighted and scored rows that pass cleaning, rounded to 6 places.
proc_rolled AS (
  SELECT *,
    avg(distance) OVER w5 AS distance_rolling_avg_5,
    CASE WHEN count(distance) OVER w10 >= 3 AND count(*) OVER wa >= 10 THEN avg(distance) OVER w10 END AS distance_rolling_avg_10,
    avg(moving_time) OVER w5 AS moving_time_rolling_avg_5,
    CASE WHEN count(moving_time) OVER w10 >= 3 AND count(*) OVER wa >= 10 THEN avg(moving_time) OVER w10 END AS moving_time_rolling_avg_10,
    avg(average_heartrate) OVER w5 AS average_heartrate_rolling_avg_5,
    CASE WHEN count(average_heartrate) OVER w10 >= 3 AND count(*) OVER wa >= 10 THEN avg(average_heartrate) OVER w10 END AS average_heartrate_rolling_avg_10,
    avg(pace_min_per_km) OVER w5 AS pace_min_per_km_rolling_avg_5,
    CASE WHEN count(pace_min_per_km) OVER w10 >= 3 AND count(*) OVER wa >= 10 THEN avg(pace_min_per_km) OVER w10 END AS pace_min_per_km_rolling_avg_10,
    avg(elevation_per_km) OVER w5 AS elevation_per_km_rolling_avg_5,
    CASE WHEN count(elevation_per_km) OVER w10 >= 3 AND count(*) OVER wa >= 10 THEN avg(elevation_per_km) OVER w10 END AS elevation_per_km_rolling_avg_10,
    avg(pace_min_per_km) OVER w5 - pace_min_per_km AS pace_improvement,
    start_date_local AS activity_date,
    CAST(floor((epoch_us(TIMESTAMP '2024-12-26 00:00:00') - epoch_us(start_date_local)) / 86400000000.0) AS BIGINT) AS days_ago
  FROM knn_out
  WINDOW w5 AS (PARTITION BY athlete_id ORDER BY start_date_local ASC NULLS LAST, activity_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY athlete_id ORDER BY start_date_local ASC NULLS LAST, activity_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY athlete_id)
),
proc_weighted AS (
  SELECT *, CASE WHEN days_ago <= 30 THEN 1.0 WHEN days_ago <= 90 THEN 0.8 WHEN days_ago <= 180 THEN 0.5 ELSE 0.3 END AS recency_weight
  FROM proc_rolled
),
proc_flags AS (
  SELECT p.*, h.max_hr AS _max_hr,
    coalesce(p.activity_date >= TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 60 DAY, false) AS _cand,
    bool_or(p.average_heartrate IS NOT NULL) OVER (PARTITION BY p.athlete_id) AS _has_hr
  FROM proc_weighted p JOIN max_hr h USING (athlete_id)
),
proc_ranked AS (
  SELECT *, count(*) FILTER (WHERE _cand) OVER (PARTITION BY athlete_id) AS _ncand,
    CASE WHEN _cand AND pace_min_per_km IS NOT NULL THEN
      row_number() OVER (PARTITION BY athlete_id, _cand AND pace_min_per_km IS NOT NULL ORDER BY pace_min_per_km, activity_id) END AS _qr
  FROM proc_flags
),
proc_fast AS (
  SELECT *, CASE WHEN _has_hr THEN coalesce(_cand AND average_heartrate > 0.85 * _max_hr, false)
                 ELSE coalesce(_qr <= greatest(5, floor(_ncand / 10)), false) END AS _fast
  FROM proc_ranked
),
proc_threshold AS (
  SELECT athlete_id, CASE WHEN count(*) FILTER (WHERE _fast) >= 5 THEN median(pace_min_per_km) FILTER (WHERE _fast)
                          ELSE median(pace_min_per_km) END AS _th
  FROM proc_fast GROUP BY athlete_id
),
proc_scored AS (
  SELECT f.*,
    CASE WHEN f._has_hr THEN
      CASE WHEN f.average_heartrate IS NOT NULL AND f._max_hr > 0 THEN least(greatest(f.average_heartrate / f._max_hr, 0.5), 1.0) END
      ELSE 0.75 END AS hr_effort,
    CASE WHEN f.pace_min_per_km > 0 AND t._th IS NOT NULL THEN least(greatest(t._th / f.pace_min_per_km, 0.5), 1.2) END AS pace_effort
  FROM proc_fast f JOIN proc_threshold t USING (athlete_id)
),
proc_final AS (
  SELECT *,
    CASE WHEN _has_hr THEN CASE WHEN hr_effort IS NOT NULL AND pace_effort IS NOT NULL
                                THEN least(greatest(0.6 * hr_effort + 0.4 * pace_effort, 0.5), 1.0) END
         WHEN pace_effort IS NOT NULL THEN least(greatest(pace_effort, 0.5), 1.0) END AS effort_score
  FROM proc_scored
  WHERE moving_time >= 60 AND pace_min_per_km BETWEEN 2 AND 12 AND distance BETWEEN 500 AND 150000
    AND (average_heartrate IS NULL OR average_heartrate BETWEEN 60 AND 220)
),
processed AS (
  SELECT athlete_id, activity_id, activity_name, activity_type, sport_type, start_date, start_date_local, timezone,
    round_even(distance, 6) AS distance, round_even(moving_time, 6) AS moving_time, elapsed_time,
    round_even(total_elevation_gain, 6) AS total_elevation_gain, round_even(average_speed, 6) AS average_speed,
    round_even(max_speed, 6) AS max_speed, round_even(average_heartrate, 6) AS average_heartrate,
    round_even(max_heartrate, 6) AS max_heartrate, round_even(elev_high, 6) AS elev_high, round_even(elev_low, 6) AS elev_low,
    start_latlng, end_latlng, achievement_count, kudos_count, round_even(suffer_score, 6) AS suffer_score,
    round_even(average_cadence, 6) AS average_cadence, round_even(average_watts, 6) AS average_watts,
    round_even(weighted_average_watts, 6) AS weighted_average_watts, round_even(kilojoules, 6) AS kilojoules,
    device_watts, has_heartrate, round_even(max_watts, 6) AS max_watts, device_name, workout_type, source,
    round_even(age, 6) AS age, round_even(pace_min_per_km, 6) AS pace_min_per_km,
    round_even(elevation_per_km, 6) AS elevation_per_km, round_even(moving_efficiency, 6) AS moving_efficiency,
    round_even(rest_ratio, 6) AS rest_ratio, day_of_week, hour_of_day, is_weekend, month, week_of_year,
    round_even(distance_rolling_avg_5, 6) AS distance_rolling_avg_5, round_even(distance_rolling_avg_10, 6) AS distance_rolling_avg_10,
    round_even(moving_time_rolling_avg_5, 6) AS moving_time_rolling_avg_5, round_even(moving_time_rolling_avg_10, 6) AS moving_time_rolling_avg_10,
    round_even(average_heartrate_rolling_avg_5, 6) AS average_heartrate_rolling_avg_5,
    round_even(average_heartrate_rolling_avg_10, 6) AS average_heartrate_rolling_avg_10,
    round_even(pace_min_per_km_rolling_avg_5, 6) AS pace_min_per_km_rolling_avg_5,
    round_even(pace_min_per_km_rolling_avg_10, 6) AS pace_min_per_km_rolling_avg_10,
    round_even(elevation_per_km_rolling_avg_5, 6) AS elevation_per_km_rolling_avg_5,
    round_even(elevation_per_km_rolling_avg_10, 6) AS elevation_per_km_rolling_avg_10,
    round_even(pace_improvement, 6) AS pace_improvement, activity_date, days_ago, round_even(recency_weight, 6) AS recency_weight,
    round_even(hr_effort, 6) AS hr_effort, round_even(pace_effort, 6) AS pace_effort, round_even(effort_score, 6) AS effort_score
  FROM proc_final
)
