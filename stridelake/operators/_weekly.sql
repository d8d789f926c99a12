-- uses: _processed
-- Weekly load over all history and trend weeks over the last 12 weeks, from processed rows.
weekly_load AS (
  SELECT athlete_id, CAST(date_trunc('week', coalesce(start_date_local, start_date)) AS DATE) AS week_start,
    sum(coalesce(distance, 0)) / 1000.0 AS distance_km, sum(coalesce(moving_time, 0)) AS time_s,
    count(DISTINCT CAST(coalesce(start_date_local, start_date) AS DATE)) AS run_days
  FROM processed WHERE coalesce(start_date_local, start_date) IS NOT NULL GROUP BY ALL
),
load_ranked AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) AS rn FROM weekly_load),
load_context AS (
  SELECT athlete_id, coalesce(max_by(distance_km, week_start) FILTER (WHERE distance_km > 0), 30.0) AS base_km,
    max(distance_km) FILTER (WHERE rn = 1) AS acute_km,
    avg(distance_km) FILTER (WHERE rn <= 6) AS chronic_mean, sum(distance_km) FILTER (WHERE rn <= 6) AS chronic_sum,
    CAST(avg(run_days) FILTER (WHERE rn <= 6) AS DOUBLE) AS avg_run_days, count(*) FILTER (WHERE rn <= 6) AS weeks_used
  FROM load_ranked GROUP BY athlete_id
),
load_ctx AS (
  SELECT athlete_id, base_km, acute_km, CASE WHEN chronic_sum > 0 THEN chronic_mean ELSE base_km END AS chronic_km,
    avg_run_days, weeks_used FROM load_context
),
load_final AS (
  SELECT athlete_id, base_km, acute_km, chronic_km, CASE WHEN chronic_km > 0 THEN acute_km / chronic_km ELSE 1.0 END AS ratio,
    avg_run_days, weeks_used FROM load_ctx
),
targets AS (
  SELECT athlete_id,
    CASE WHEN acute_km = 0 AND chronic_km > 0 THEN 0.6 WHEN ratio > 1.3 THEN 0.9 WHEN ratio < 0.8 THEN 1.08 ELSE 1.03 END AS factor,
    base_km FROM load_final
),
target_final AS (
  SELECT athlete_id, factor, round_even(least(greatest(base_km * factor, base_km * 0.5), base_km * 1.3), 1) AS target_km FROM targets
),
patterns AS (
  SELECT athlete_id, CAST(least(greatest(round_even(avg_run_days, 0), 3), 5) AS INTEGER) AS planned_run_days FROM load_final
),
pattern_final AS (
  SELECT athlete_id, planned_run_days,
    CASE planned_run_days WHEN 3 THEN ['Tuesday', 'Thursday', 'Saturday'] WHEN 4 THEN ['Tuesday', 'Thursday', 'Saturday', 'Sunday']
         ELSE ['Tuesday', 'Wednesday', 'Thursday', 'Saturday', 'Sunday'] END AS run_days
  FROM patterns
),
trend_weeks AS (
  SELECT athlete_id, CAST(date_trunc('week', coalesce(start_date_local, start_date)) AS DATE) AS week_start,
    sum(coalesce(distance, 0)) AS d, sum(coalesce(moving_time, 0)) AS t, sum(coalesce(total_elevation_gain, 0)) AS g,
    sum(average_heartrate * moving_time) FILTER (WHERE average_heartrate > 0 AND moving_time > 0) AS hrt,
    sum(moving_time) FILTER (WHERE average_heartrate > 0 AND moving_time > 0) AS hrw
  FROM processed
  WHERE coalesce(start_date_local, start_date) >= TIMESTAMP '2024-12-26 00:00:00' - INTERVAL 84 DAY
  GROUP BY ALL
),
weekly_trends AS (
  SELECT athlete_id, week_start, CASE WHEN d > 0 THEN d / 1000.0 END AS distance_km,
    CASE WHEN t > 0 AND d > 0 THEN t / (d / 1000.0) END AS pace_s_per_km,
    CASE WHEN hrw > 0 THEN hrt / hrw END AS heartrate, CASE WHEN g > 0 THEN g END AS elevation_m
  FROM trend_weeks
)
