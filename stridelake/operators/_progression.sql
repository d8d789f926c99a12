-- uses: _records
-- Efforts that beat every earlier one of the same athlete and distance.
timed_efforts AS (
  SELECT athlete_id, label, activity_id, start_date_local, elapsed_time FROM canonical WHERE source = 'oauth'
  UNION ALL
  SELECT p.athlete_id, t.label, p.activity_id, p.start_date_local, p.elapsed_time
  FROM processed p JOIN rec_targets t ON p.distance >= t.band_target * 0.95 AND p.distance <= t.band_target * 1.05
  WHERE starts_with(p.athlete_id, 'csv_')
),
faster AS (
  SELECT *, min(elapsed_time) OVER (PARTITION BY athlete_id, label ORDER BY start_date_local, elapsed_time, activity_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM timed_efforts WHERE elapsed_time > 0 AND start_date_local IS NOT NULL
  QUALIFY best IS NULL OR elapsed_time < best
),
progression AS (
  SELECT athlete_id, label, CAST(row_number() OVER w AS INTEGER) AS record_no, activity_id, start_date_local,
    CAST(elapsed_time AS BIGINT) AS time_seconds, CAST(best - elapsed_time AS BIGINT) AS improvement_seconds,
    date_sub('day', lag(start_date_local) OVER w, start_date_local) AS days_since_previous
  FROM faster
  WINDOW w AS (PARTITION BY athlete_id, label ORDER BY start_date_local, elapsed_time, activity_id)
)
