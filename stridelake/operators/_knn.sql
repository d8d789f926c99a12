-- k-NN gap filling of the seven imputation columns over the rows of knn_in.
knn_base AS (SELECT * REPLACE (CAST(average_heartrate AS DOUBLE) AS average_heartrate, CAST(max_heartrate AS DOUBLE) AS max_heartrate, CAST(average_cadence AS DOUBLE) AS average_cadence, CAST(pace_min_per_km AS DOUBLE) AS pace_min_per_km, CAST(moving_time AS DOUBLE) AS moving_time, CAST(distance AS DOUBLE) AS distance, CAST(total_elevation_gain AS DOUBLE) AS total_elevation_gain) FROM knn_in),
knn_flags AS (
  SELECT athlete_id, activity_id, average_heartrate, max_heartrate, average_cadence, pace_min_per_km, moving_time, distance, total_elevation_gain,
    max(CASE WHEN average_heartrate IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f0,
    max(CASE WHEN max_heartrate IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f1,
    max(CASE WHEN average_cadence IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f2,
    max(CASE WHEN pace_min_per_km IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f3,
    max(CASE WHEN moving_time IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f4,
    max(CASE WHEN distance IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f5,
    max(CASE WHEN total_elevation_gain IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS f6
  FROM knn_base
),
knn_eligible_rows AS (
  SELECT *, f0 + f1 + f2 + f3 + f4 + f5 + f6 AS nc FROM knn_flags
),
knn_eligible AS (
  SELECT athlete_id, activity_id, average_heartrate, max_heartrate, average_cadence, pace_min_per_km, moving_time, distance, total_elevation_gain,
    max(CASE WHEN average_heartrate IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k0, avg(average_heartrate) OVER (PARTITION BY athlete_id) AS mean0,
    max(CASE WHEN max_heartrate IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k1, avg(max_heartrate) OVER (PARTITION BY athlete_id) AS mean1,
    max(CASE WHEN average_cadence IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k2, avg(average_cadence) OVER (PARTITION BY athlete_id) AS mean2,
    max(CASE WHEN pace_min_per_km IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k3, avg(pace_min_per_km) OVER (PARTITION BY athlete_id) AS mean3,
    max(CASE WHEN moving_time IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k4, avg(moving_time) OVER (PARTITION BY athlete_id) AS mean4,
    max(CASE WHEN distance IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k5, avg(distance) OVER (PARTITION BY athlete_id) AS mean5,
    max(CASE WHEN total_elevation_gain IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY athlete_id) AS k6, avg(total_elevation_gain) OVER (PARTITION BY athlete_id) AS mean6
  FROM knn_eligible_rows WHERE nc >= 3 AND 2 * ((CASE WHEN f0 = 1 AND average_heartrate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f1 = 1 AND max_heartrate IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f2 = 1 AND average_cadence IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f3 = 1 AND pace_min_per_km IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f4 = 1 AND moving_time IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f5 = 1 AND distance IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f6 = 1 AND total_elevation_gain IS NULL THEN 1 ELSE 0 END)) < nc
),
knn_e AS (SELECT *, CAST(k0 + k1 + k2 + k3 + k4 + k5 + k6 AS DOUBLE) AS k FROM knn_eligible),
knn_pairs AS (
  SELECT r.athlete_id, r.activity_id AS rid, d.activity_id AS did,
    CASE WHEN ((CASE WHEN r.average_heartrate IS NOT NULL AND d.average_heartrate IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.max_heartrate IS NOT NULL AND d.max_heartrate IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.average_cadence IS NOT NULL AND d.average_cadence IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.pace_min_per_km IS NOT NULL AND d.pace_min_per_km IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.moving_time IS NOT NULL AND d.moving_time IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.distance IS NOT NULL AND d.distance IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.total_elevation_gain IS NOT NULL AND d.total_elevation_gain IS NOT NULL THEN 1 ELSE 0 END)) > 0 THEN sqrt(r.k / ((CASE WHEN r.average_heartrate IS NOT NULL AND d.average_heartrate IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.max_heartrate IS NOT NULL AND d.max_heartrate IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.average_cadence IS NOT NULL AND d.average_cadence IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.pace_min_per_km IS NOT NULL AND d.pace_min_per_km IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.moving_time IS NOT NULL AND d.moving_time IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.distance IS NOT NULL AND d.distance IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN r.total_elevation_gain IS NOT NULL AND d.total_elevation_gain IS NOT NULL THEN 1 ELSE 0 END)) * (coalesce((r.average_heartrate - d.average_heartrate) * (r.average_heartrate - d.average_heartrate), 0.0) + coalesce((r.max_heartrate - d.max_heartrate) * (r.max_heartrate - d.max_heartrate), 0.0) + coalesce((r.average_cadence - d.average_cadence) * (r.average_cadence - d.average_cadence), 0.0) + coalesce((r.pace_min_per_km - d.pace_min_per_km) * (r.pace_min_per_km - d.pace_min_per_km), 0.0) + coalesce((r.moving_time - d.moving_time) * (r.moving_time - d.moving_time), 0.0) + coalesce((r.distance - d.distance) * (r.distance - d.distance), 0.0) + coalesce((r.total_elevation_gain - d.total_elevation_gain) * (r.total_elevation_gain - d.total_elevation_gain), 0.0))) END AS dist,
    (r.k0 = 1 AND r.average_heartrate IS NULL) AS g0, (r.k1 = 1 AND r.max_heartrate IS NULL) AS g1, (r.k2 = 1 AND r.average_cadence IS NULL) AS g2, (r.k3 = 1 AND r.pace_min_per_km IS NULL) AS g3, (r.k4 = 1 AND r.moving_time IS NULL) AS g4, (r.k5 = 1 AND r.distance IS NULL) AS g5, (r.k6 = 1 AND r.total_elevation_gain IS NULL) AS g6, d.average_heartrate AS d0, d.max_heartrate AS d1, d.average_cadence AS d2, d.pace_min_per_km AS d3, d.moving_time AS d4, d.distance AS d5, d.total_elevation_gain AS d6
  FROM knn_e r JOIN knn_e d ON r.athlete_id = d.athlete_id AND r.activity_id <> d.activity_id
  WHERE (r.k0 = 1 AND r.average_heartrate IS NULL) OR (r.k1 = 1 AND r.max_heartrate IS NULL) OR (r.k2 = 1 AND r.average_cadence IS NULL) OR (r.k3 = 1 AND r.pace_min_per_km IS NULL) OR (r.k4 = 1 AND r.moving_time IS NULL) OR (r.k5 = 1 AND r.distance IS NULL) OR (r.k6 = 1 AND r.total_elevation_gain IS NULL)
),
knn_c0 AS (
  SELECT athlete_id, rid, avg(d0) AS v FROM (
    SELECT athlete_id, rid, d0 FROM knn_pairs WHERE g0 AND d0 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_c1 AS (
  SELECT athlete_id, rid, avg(d1) AS v FROM (
    SELECT athlete_id, rid, d1 FROM knn_pairs WHERE g1 AND d1 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_c2 AS (
  SELECT athlete_id, rid, avg(d2) AS v FROM (
    SELECT athlete_id, rid, d2 FROM knn_pairs WHERE g2 AND d2 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_c3 AS (
  SELECT athlete_id, rid, avg(d3) AS v FROM (
    SELECT athlete_id, rid, d3 FROM knn_pairs WHERE g3 AND d3 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_c4 AS (
  SELECT athlete_id, rid, avg(d4) AS v FROM (
    SELECT athlete_id, rid, d4 FROM knn_pairs WHERE g4 AND d4 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_c5 AS (
  SELECT athlete_id, rid, avg(d5) AS v FROM (
    SELECT athlete_id, rid, d5 FROM knn_pairs WHERE g5 AND d5 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_c6 AS (
  SELECT athlete_id, rid, avg(d6) AS v FROM (
    SELECT athlete_id, rid, d6 FROM knn_pairs WHERE g6 AND d6 IS NOT NULL AND dist IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, rid ORDER BY dist, did) <= 5)
  GROUP BY athlete_id, rid
),
knn_out AS (
  SELECT b.* REPLACE (
  coalesce(b.average_heartrate, CASE WHEN e.k0 = 1 AND e.average_heartrate IS NULL THEN coalesce(c0.v, e.mean0) END) AS average_heartrate,
  coalesce(b.max_heartrate, CASE WHEN e.k1 = 1 AND e.max_heartrate IS NULL THEN coalesce(c1.v, e.mean1) END) AS max_heartrate,
  coalesce(b.average_cadence, CASE WHEN e.k2 = 1 AND e.average_cadence IS NULL THEN coalesce(c2.v, e.mean2) END) AS average_cadence,
  coalesce(b.pace_min_per_km, CASE WHEN e.k3 = 1 AND e.pace_min_per_km IS NULL THEN coalesce(c3.v, e.mean3) END) AS pace_min_per_km,
  coalesce(b.moving_time, CASE WHEN e.k4 = 1 AND e.moving_time IS NULL THEN coalesce(c4.v, e.mean4) END) AS moving_time,
  coalesce(b.distance, CASE WHEN e.k5 = 1 AND e.distance IS NULL THEN coalesce(c5.v, e.mean5) END) AS distance,
  coalesce(b.total_elevation_gain, CASE WHEN e.k6 = 1 AND e.total_elevation_gain IS NULL THEN coalesce(c6.v, e.mean6) END) AS total_elevation_gain)
  FROM knn_base b LEFT JOIN knn_e e ON e.athlete_id = b.athlete_id AND e.activity_id = b.activity_id
  LEFT JOIN knn_c0 c0 ON c0.athlete_id = b.athlete_id AND c0.rid = b.activity_id
  LEFT JOIN knn_c1 c1 ON c1.athlete_id = b.athlete_id AND c1.rid = b.activity_id
  LEFT JOIN knn_c2 c2 ON c2.athlete_id = b.athlete_id AND c2.rid = b.activity_id
  LEFT JOIN knn_c3 c3 ON c3.athlete_id = b.athlete_id AND c3.rid = b.activity_id
  LEFT JOIN knn_c4 c4 ON c4.athlete_id = b.athlete_id AND c4.rid = b.activity_id
  LEFT JOIN knn_c5 c5 ON c5.athlete_id = b.athlete_id AND c5.rid = b.activity_id
  LEFT JOIN knn_c6 c6 ON c6.athlete_id = b.athlete_id AND c6.rid = b.activity_id
)