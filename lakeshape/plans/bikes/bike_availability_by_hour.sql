-- Mean share of occupied docks per street and hour.
WITH m AS (SELECT DISTINCT seq, arrival_time, body FROM bike_feed),
mj AS (SELECT seq, arrival_time, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM m),
r AS (
  SELECT seq, arrival_time, CASE WHEN json_type(j, '$.BikepointID') = 'VARCHAR' THEN json_extract_string(j, '$.BikepointID') END AS BikepointID, CASE WHEN json_type(j, '$.Street') = 'VARCHAR' THEN json_extract_string(j, '$.Street') END AS Street, CASE WHEN json_type(j, '$.Neighbourhood') = 'VARCHAR' THEN json_extract_string(j, '$.Neighbourhood') END AS Neighbourhood, CASE WHEN json_type(j, '$.Latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Latitude') AS DOUBLE) END AS Latitude, CASE WHEN json_type(j, '$.Longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Longitude') AS DOUBLE) END AS Longitude, CASE WHEN json_type(j, '$.No_Bikes') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.No_Bikes') AS BIGINT) END AS No_Bikes, CASE WHEN json_type(j, '$.No_Empty_Docks') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.No_Empty_Docks') AS BIGINT) END AS No_Empty_Docks
  FROM mj WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')
SELECT Street, date_trunc('hour', arrival_time) AS hour_start, AVG(No_Bikes / (No_Bikes + No_Empty_Docks)) AS availability,
       COUNT(*) AS readings
FROM r WHERE No_Bikes IS NOT NULL AND No_Empty_Docks IS NOT NULL AND No_Bikes + No_Empty_Docks > 0 GROUP BY 1, 2
