-- uses: _records
SELECT label, rank, athlete_id, athlete_name, source, time_seconds,
  CASE WHEN label IN ('400m', '1K') THEN printf('%d:%02d', CAST(floor(time_seconds) AS BIGINT) // 60, CAST(floor(time_seconds) AS BIGINT) % 60)
       ELSE printf('%d:%02d:%02d', CAST(floor(time_seconds) AS BIGINT) // 3600, (CAST(floor(time_seconds) AS BIGINT) % 3600) // 60,
                   CAST(floor(time_seconds) AS BIGINT) % 60) END AS time_formatted,
  pace_min_per_km,
  printf('%d:%02d', CAST(floor(pace_min_per_km) AS BIGINT), CAST(floor((pace_min_per_km - floor(pace_min_per_km)) * 60) AS BIGINT)) AS pace_formatted,
  coalesce(strftime(start_date_local, '%Y-%m-%dT%H:%M:%S'), 'Unknown') AS date
FROM board
