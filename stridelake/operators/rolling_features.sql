-- uses: _metrics
r AS (
  SELECT athlete_id, activity_id, count(*) OVER (PARTITION BY athlete_id) AS n_rows,
    avg(distance) OVER w5 AS d5, avg(distance) OVER w10 AS d10, count(distance) OVER w10 AS dn,
    avg(moving_time) OVER w5 AS t5, avg(moving_time) OVER w10 AS t10, count(moving_time) OVER w10 AS tn,
    avg(average_heartrate) OVER w5 AS h5, avg(average_heartrate) OVER w10 AS h10, count(average_heartrate) OVER w10 AS hn,
    avg(pace_min_per_km) OVER w5 AS p5, avg(pace_min_per_km) OVER w10 AS p10, count(pace_min_per_km) OVER w10 AS pn,
    avg(elevation_per_km) OVER w5 AS e5, avg(elevation_per_km) OVER w10 AS e10, count(elevation_per_km) OVER w10 AS en
  FROM metrics
  WINDOW w5 AS (PARTITION BY athlete_id ORDER BY start_date_local ASC NULLS LAST, activity_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY athlete_id ORDER BY start_date_local ASC NULLS LAST, activity_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT athlete_id, activity_id,
  d5 AS distance_rolling_avg_5, CASE WHEN dn >= 3 AND n_rows >= 10 THEN d10 END AS distance_rolling_avg_10,
  t5 AS moving_time_rolling_avg_5, CASE WHEN tn >= 3 AND n_rows >= 10 THEN t10 END AS moving_time_rolling_avg_10,
  h5 AS average_heartrate_rolling_avg_5, CASE WHEN hn >= 3 AND n_rows >= 10 THEN h10 END AS average_heartrate_rolling_avg_10,
  p5 AS pace_min_per_km_rolling_avg_5, CASE WHEN pn >= 3 AND n_rows >= 10 THEN p10 END AS pace_min_per_km_rolling_avg_10,
  e5 AS elevation_per_km_rolling_avg_5, CASE WHEN en >= 3 AND n_rows >= 10 THEN e10 END AS elevation_per_km_rolling_avg_10
FROM r
