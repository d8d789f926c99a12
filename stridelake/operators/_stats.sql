-- uses: _processed
-- Per-athlete totals of processed rows.
st_agg AS (
  SELECT athlete_id, count(*) AS total_runs, coalesce(sum(distance), 0) AS m, coalesce(sum(moving_time), 0) AS s,
    coalesce(sum(CAST(total_elevation_gain AS DECIMAL(38, 6))), 0) AS gain, avg(average_heartrate) AS hr, avg(pace_min_per_km) AS pace
  FROM processed GROUP BY athlete_id
),
st_r AS (SELECT *, CAST(round_even(s, 0) AS BIGINT) AS secs, floor(pace) AS pm, round_even((pace - floor(pace)) * 60, 0) AS ps FROM st_agg),
stats AS (
SELECT athlete_id, total_runs, round_even(m / 1000.0, 1) AS total_km, round_even(s / 3600.0, 1) AS total_hours,
  printf('%dh %dm', secs // 3600, (secs % 3600) // 60) AS total_time,
  CAST(trunc(gain) AS BIGINT) AS total_elevation, CAST(coalesce(round_even(hr, 0), 0) AS BIGINT) AS avg_heartrate,
  CASE WHEN pace IS NULL THEN '-' WHEN ps >= 60 THEN printf('%d:%02d', CAST(pm + 1 AS BIGINT), 0)
       ELSE printf('%d:%02d', CAST(pm AS BIGINT), CAST(ps AS BIGINT)) END AS avg_pace
FROM st_r
)
