-- Interpolation by position, straight-line forecasts and the trend report over trend_series_in.
ts_pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY athlete_id, metric ORDER BY week_start) - 1 AS INTEGER) AS pos FROM trend_series_in
),
ts_known AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wb AS p0, last_value(value IGNORE NULLS) OVER wb AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER wf AS p1, first_value(value IGNORE NULLS) OVER wf AS v1
  FROM ts_pos
  WINDOW wb AS (PARTITION BY athlete_id, metric ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY athlete_id, metric ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
interp AS (
  SELECT athlete_id, metric, pos, week_start,
    CASE WHEN value IS NOT NULL THEN value WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN v0 + (v1 - v0) * (pos - p0) / (p1 - p0)
         WHEN p0 IS NOT NULL THEN v0 WHEN p1 IS NOT NULL THEN v1 ELSE 0.0 END AS value
  FROM ts_known
),
fc_tail AS (
  SELECT *, count(*) OVER (PARTITION BY athlete_id, metric) AS n FROM interp
),
fc_points AS (
  SELECT *, least(n, 8) AS m, CAST(pos - (n - least(n, 8)) AS DOUBLE) AS x FROM fc_tail WHERE pos >= n - least(n, 8)
),
fc_fit AS (
  SELECT athlete_id, metric, any_value(n) AS n, any_value(m) AS m, max(week_start) AS last_week,
    regr_slope(value, x) FILTER (WHERE value > 0) AS a, regr_intercept(value, x) FILTER (WHERE value > 0) AS b,
    count(*) FILTER (WHERE value > 0) AS cnt, max(value) FILTER (WHERE value > 0) AS only_value
  FROM fc_points GROUP BY athlete_id, metric
),
fc_steps AS (SELECT *, unnest(range(1, 5)) AS step FROM fc_fit),
forecast AS (
  SELECT athlete_id, metric, CAST(step AS INTEGER) AS step, last_week + CAST(7 * step AS INTEGER) AS week_start,
    CASE WHEN cnt >= 2 THEN greatest(0.0, a * (n + step - 1) + b) WHEN cnt = 1 THEN only_value ELSE 0.0 END AS value,
    CASE WHEN cnt >= 2 THEN greatest(0.0, a * (m + step - 1) + b) WHEN cnt = 1 THEN only_value ELSE 0.0 END AS value_aligned,
    n
  FROM fc_steps
),
trend_report AS (
  SELECT athlete_id, metric, 'history' AS kind, pos, week_start, value FROM interp
  UNION ALL
  SELECT athlete_id, metric, 'forecast' AS kind, CAST(n + step - 1 AS INTEGER) AS pos, week_start, value FROM forecast
)
