-- Messages unusable for the street aggregate, one row per reason.
WITH m AS (SELECT DISTINCT seq, arrival_time, body FROM bike_feed),
mj AS (SELECT seq, arrival_time, body, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j FROM m)
SELECT seq, 'not_json' AS reason, arrival_time, body FROM mj WHERE j IS NULL
UNION ALL SELECT seq, 'missing_street', arrival_time, body FROM mj WHERE j IS NOT NULL AND coalesce(json_type(j, '$.Street'), '') <> 'VARCHAR'
UNION ALL SELECT seq, 'bad_no_bikes', arrival_time, body FROM mj WHERE j IS NOT NULL AND coalesce(json_type(j, '$.No_Bikes'), '') NOT IN ('BIGINT', 'UBIGINT')
