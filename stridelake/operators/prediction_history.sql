WITH rows AS (
  SELECT DISTINCT athlete_id, prediction_id, prediction_timestamp, outputs.recommended_pace_decimal AS recommended_pace_decimal
  FROM prediction_log
)
SELECT athlete_id,
  CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY prediction_timestamp DESC, prediction_id ASC, recommended_pace_decimal ASC) AS INTEGER) AS position,
  prediction_id, prediction_timestamp, recommended_pace_decimal
FROM rows
QUALIFY position <= 10
