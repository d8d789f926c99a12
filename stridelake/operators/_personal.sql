-- uses: _records
-- Six personal records per athlete with processed rows.
grid AS (SELECT a.athlete_id, t.label, t.nominal, t.ord FROM (SELECT DISTINCT athlete_id FROM processed) a CROSS JOIN rec_targets t),
picked AS (
  SELECT g.athlete_id, g.label, g.nominal, g.ord,
    CASE WHEN r.label IS NOT NULL THEN 'recorded' WHEN p.label IS NOT NULL THEN 'projected' ELSE 'none' END AS basis,
    CASE WHEN r.label IS NOT NULL THEN CAST(r.elapsed_time AS DOUBLE) ELSE p.time_seconds END AS seconds,
    CASE WHEN r.label IS NOT NULL THEN r.distance_meters WHEN p.label IS NOT NULL THEN p.distance_meters ELSE g.nominal END AS distance_meters,
    CASE WHEN r.label IS NOT NULL THEN r.pace_min_per_km ELSE p.pace_min_per_km END AS pace,
    CASE WHEN r.label IS NOT NULL THEN CAST(r.start_date_local AS DATE) ELSE p.activity_date END AS day
  FROM grid g LEFT JOIN recorded r USING (athlete_id, label) LEFT JOIN projected p USING (athlete_id, label)
),
f AS (SELECT *, CAST(round_even(seconds, 0) AS BIGINT) AS s, floor(pace) AS pm, round_even((pace - floor(pace)) * 60, 0) AS ps FROM picked),
personal AS (
SELECT athlete_id, label AS distance_label, distance_meters,
  CASE WHEN basis = 'none' OR s IS NULL THEN '-' WHEN nominal < 5000 THEN printf('%d:%02d', s // 60, s % 60)
       ELSE printf('%d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) END AS time,
  CASE WHEN basis = 'none' OR pace IS NULL THEN '-' WHEN ps >= 60 THEN printf('%d:%02d', CAST(pm + 1 AS BIGINT), 0)
       ELSE printf('%d:%02d', CAST(pm AS BIGINT), CAST(ps AS BIGINT)) END AS pace,
  CASE WHEN basis = 'none' THEN '-' ELSE coalesce(strftime(day, '%Y-%m-%d'), 'Unknown') END AS date,
  basis, ord
FROM f
)
