WITH cells AS (
  FROM (SELECT DISTINCT * FROM population_projection) UNPIVOT INCLUDE NULLS (cell FOR year IN (COLUMNS('^y\d{4}$')))
), parts AS (
  SELECT string_split(series_key, ',') AS k, CAST(substr(year, 2) AS INT) AS year, TRY_CAST(CASE WHEN regexp_full_match(trim(cell), '-?[0-9]+') THEN trim(cell) END AS INT) AS n FROM cells
)
SELECT CASE k[2] WHEN 'BSL' THEN 'Baseline projections' WHEN 'LFRT' THEN 'Sensitivity test: lower fertility'
    WHEN 'LMRT' THEN 'Sensitivity test: lower mortality' WHEN 'HMIGR' THEN 'Sensitivity test: higher migration'
    WHEN 'LMIGR' THEN 'Sensitivity test: lower migration' WHEN 'NMIGR' THEN 'Sensitivity test: no migration' ELSE k[2] END AS projection,
  k[3] AS sex, k[6] AS geo, k[4] AS age, year, CAST(sum(n) AS BIGINT) AS population
FROM parts WHERE len(k) >= 6 AND k[4] <> 'TOTAL' AND k[3] <> 'T' AND k[6] NOT IN ('EA20', 'EU27_2020')
GROUP BY ALL
