-- uses: _metrics
SELECT athlete_id, activity_id,
  avg(pace_min_per_km) OVER (PARTITION BY athlete_id ORDER BY start_date_local ASC NULLS LAST, activity_id
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) - pace_min_per_km AS pace_improvement
FROM metrics
