-- uses: _weekly
-- Each week's plan from all earlier weeks, beside what was run.
planned_weeks AS (
  SELECT athlete_id, CAST(unnest(generate_series(CAST(min(week_start) + 7 AS TIMESTAMP), TIMESTAMP '2024-12-16', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM weekly_load GROUP BY athlete_id
),
earlier_weeks AS (
  SELECT p.athlete_id, p.week_start, l.week_start AS earlier, l.distance_km, l.run_days,
    row_number() OVER (PARTITION BY p.athlete_id, p.week_start ORDER BY l.week_start DESC) AS rn
  FROM planned_weeks p JOIN weekly_load l ON l.athlete_id = p.athlete_id AND l.week_start < p.week_start
),
week_base AS (
  SELECT athlete_id, week_start, coalesce(max_by(distance_km, earlier) FILTER (WHERE distance_km > 0), 30.0) AS base_km,
    max(distance_km) FILTER (WHERE rn = 1) AS acute_km, avg(distance_km) FILTER (WHERE rn <= 6) AS mean_km,
    avg(run_days) FILTER (WHERE rn <= 6) AS mean_days
  FROM earlier_weeks GROUP BY athlete_id, week_start
),
week_ratio AS (
  SELECT *, CASE WHEN mean_km > 0 THEN mean_km ELSE base_km END AS chronic_km, acute_km / chronic_km AS ratio,
    CAST(least(greatest(round_even(mean_days, 0), 3), 5) AS INTEGER) AS planned_run_days
  FROM week_base
),
week_plan AS (
  SELECT athlete_id, week_start, ratio AS load_ratio, planned_run_days,
    round_even(least(greatest(base_km * CASE WHEN acute_km = 0 THEN 0.6 WHEN ratio > 1.3 THEN 0.9 WHEN ratio < 0.8 THEN 1.08 ELSE 1.03 END,
                              base_km * 0.5), base_km * 1.3), 1) AS target_km,
    CASE planned_run_days WHEN 3 THEN ['Tuesday', 'Thursday', 'Saturday'] WHEN 4 THEN ['Tuesday', 'Thursday', 'Saturday', 'Sunday']
         ELSE ['Tuesday', 'Wednesday', 'Thursday', 'Saturday', 'Sunday'] END AS days
  FROM week_ratio
),
days_ran AS (
  SELECT athlete_id, CAST(date_trunc('week', coalesce(start_date_local, start_date)) AS DATE) AS week_start,
    list(DISTINCT dayname(coalesce(start_date_local, start_date))) AS ran
  FROM processed GROUP BY ALL
),
adherence AS (
  SELECT p.athlete_id, p.week_start, load_ratio, target_km, planned_run_days, coalesce(l.distance_km, 0) AS actual_km,
    coalesce(l.run_days, 0) AS run_days, CAST(coalesce(len(list_intersect(p.days, r.ran)), 0) AS BIGINT) AS planned_days_run,
    CASE WHEN target_km <> 0 THEN coalesce(l.distance_km, 0) / target_km END AS adherence
  FROM week_plan p LEFT JOIN weekly_load l USING (athlete_id, week_start) LEFT JOIN days_ran r USING (athlete_id, week_start)
)
