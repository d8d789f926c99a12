-- uses: _processed
f AS (
  SELECT athlete_id, activity_id, pace_min_per_km AS p, round_even(pace_min_per_km, 2) AS pb, distance,
    CAST(round_even(moving_time, 0) AS BIGINT) AS s, distance / 1000.0 * pace_min_per_km AS t
  FROM processed
)
SELECT athlete_id, activity_id,
  CASE WHEN p IS NULL THEN '-' WHEN round_even((p - floor(p)) * 60, 0) >= 60 THEN printf('%d:%02d', CAST(floor(p) + 1 AS BIGINT), 0)
       ELSE printf('%d:%02d', CAST(floor(p) AS BIGINT), CAST(round_even((p - floor(p)) * 60, 0) AS BIGINT)) END AS pace_text,
  CASE WHEN pb IS NULL THEN '-' ELSE printf('%d:%02d', CAST(floor(pb) AS BIGINT), CAST(floor((pb - floor(pb)) * 60) AS BIGINT)) END AS pace_text_board,
  CASE WHEN s IS NULL OR distance IS NULL THEN '-'
       WHEN distance < 5000 THEN printf('%d:%02d', s // 60, s % 60)
       ELSE printf('%d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) END AS duration_text,
  CASE WHEN s IS NULL THEN '-' ELSE printf('%dh %dm', s // 3600, (s % 3600) // 60) END AS total_text,
  CASE WHEN t IS NULL THEN '-' ELSE printf('%02d:%02d:%02d', CAST(floor(t / 60) AS BIGINT), CAST(floor(t - 60 * floor(t / 60)) AS BIGINT),
                                          CAST(floor((t - floor(t)) * 60) AS BIGINT)) END AS finish_text
FROM f
