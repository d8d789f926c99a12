-- uses: _metrics
m AS (SELECT athlete_id, CAST(trunc(max_hr) AS BIGINT)::DOUBLE AS m FROM max_hr),
z AS (
  SELECT athlete_id, m, unnest([{'zone': 'z1', 'name': 'Recovery', 'lo': 0.5::DOUBLE, 'hi': 0.6::DOUBLE},
                                {'zone': 'z2', 'name': 'Aerobic', 'lo': 0.6::DOUBLE, 'hi': 0.7::DOUBLE},
                                {'zone': 'z3', 'name': 'Tempo', 'lo': 0.7::DOUBLE, 'hi': 0.8::DOUBLE},
                                {'zone': 'z4', 'name': 'Threshold', 'lo': 0.8::DOUBLE, 'hi': 0.9::DOUBLE},
                                {'zone': 'z5', 'name': 'Maximum', 'lo': 0.9::DOUBLE, 'hi': NULL}]) AS z
  FROM m
)
SELECT athlete_id, z.zone AS zone, z.name AS name, CAST(floor(m * z.lo) AS BIGINT) AS min_hr,
  CAST(CASE WHEN z.hi IS NULL THEN m ELSE floor(m * z.hi) END AS BIGINT) AS max_hr
FROM z
