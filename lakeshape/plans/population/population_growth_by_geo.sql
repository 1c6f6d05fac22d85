-- Baseline change from 2022 to 2050 per area.
WITH raw AS (SELECT *, string_split(series_key, ',') AS p FROM population_projection),
clean AS (
  SELECT CASE p[2] WHEN 'BSL' THEN 'Baseline projections' WHEN 'LFRT' THEN 'Sensitivity test: lower fertility' WHEN 'LMRT' THEN 'Sensitivity test: lower mortality' WHEN 'HMIGR' THEN 'Sensitivity test: higher migration' WHEN 'LMIGR' THEN 'Sensitivity test: lower migration' WHEN 'NMIGR' THEN 'Sensitivity test: no migration' ELSE p[2] END AS projection, p[3] AS sex, p[6] AS geo,
         TRY_CAST(y2022 AS INTEGER) AS "2022",
         TRY_CAST(y2023 AS INTEGER) AS "2023",
         TRY_CAST(y2024 AS INTEGER) AS "2024",
         TRY_CAST(y2025 AS INTEGER) AS "2025",
         TRY_CAST(y2026 AS INTEGER) AS "2026",
         TRY_CAST(y2027 AS INTEGER) AS "2027",
         TRY_CAST(y2028 AS INTEGER) AS "2028",
         TRY_CAST(y2029 AS INTEGER) AS "2029",
         TRY_CAST(y2030 AS INTEGER) AS "2030",
         TRY_CAST(y2031 AS INTEGER) AS "2031",
         TRY_CAST(y2032 AS INTEGER) AS "2032",
         TRY_CAST(y2033 AS INTEGER) AS "2033",
         TRY_CAST(y2034 AS INTEGER) AS "2034",
         TRY_CAST(y2035 AS INTEGER) AS "2035",
         TRY_CAST(y2036 AS INTEGER) AS "2036",
         TRY_CAST(y2037 AS INTEGER) AS "2037",
         TRY_CAST(y2038 AS INTEGER) AS "2038",
         TRY_CAST(y2039 AS INTEGER) AS "2039",
         TRY_CAST(y2040 AS INTEGER) AS "2040",
         TRY_CAST(y2041 AS INTEGER) AS "2041",
         TRY_CAST(y2042 AS INTEGER) AS "2042",
         TRY_CAST(y2043 AS INTEGER) AS "2043",
         TRY_CAST(y2044 AS INTEGER) AS "2044",
         TRY_CAST(y2045 AS INTEGER) AS "2045",
         TRY_CAST(y2046 AS INTEGER) AS "2046",
         TRY_CAST(y2047 AS INTEGER) AS "2047",
         TRY_CAST(y2048 AS INTEGER) AS "2048",
         TRY_CAST(y2049 AS INTEGER) AS "2049",
         TRY_CAST(y2050 AS INTEGER) AS "2050",
         TRY_CAST(y2051 AS INTEGER) AS "2051",
         TRY_CAST(y2052 AS INTEGER) AS "2052",
         TRY_CAST(y2053 AS INTEGER) AS "2053",
         TRY_CAST(y2054 AS INTEGER) AS "2054",
         TRY_CAST(y2055 AS INTEGER) AS "2055",
         TRY_CAST(y2056 AS INTEGER) AS "2056",
         TRY_CAST(y2057 AS INTEGER) AS "2057",
         TRY_CAST(y2058 AS INTEGER) AS "2058",
         TRY_CAST(y2059 AS INTEGER) AS "2059",
         TRY_CAST(y2060 AS INTEGER) AS "2060",
         TRY_CAST(y2061 AS INTEGER) AS "2061",
         TRY_CAST(y2062 AS INTEGER) AS "2062",
         TRY_CAST(y2063 AS INTEGER) AS "2063",
         TRY_CAST(y2064 AS INTEGER) AS "2064",
         TRY_CAST(y2065 AS INTEGER) AS "2065",
         TRY_CAST(y2066 AS INTEGER) AS "2066",
         TRY_CAST(y2067 AS INTEGER) AS "2067",
         TRY_CAST(y2068 AS INTEGER) AS "2068",
         TRY_CAST(y2069 AS INTEGER) AS "2069",
         TRY_CAST(y2070 AS INTEGER) AS "2070",
         TRY_CAST(y2071 AS INTEGER) AS "2071",
         TRY_CAST(y2072 AS INTEGER) AS "2072",
         TRY_CAST(y2073 AS INTEGER) AS "2073",
         TRY_CAST(y2074 AS INTEGER) AS "2074",
         TRY_CAST(y2075 AS INTEGER) AS "2075",
         TRY_CAST(y2076 AS INTEGER) AS "2076",
         TRY_CAST(y2077 AS INTEGER) AS "2077",
         TRY_CAST(y2078 AS INTEGER) AS "2078",
         TRY_CAST(y2079 AS INTEGER) AS "2079",
         TRY_CAST(y2080 AS INTEGER) AS "2080",
         TRY_CAST(y2081 AS INTEGER) AS "2081",
         TRY_CAST(y2082 AS INTEGER) AS "2082",
         TRY_CAST(y2083 AS INTEGER) AS "2083",
         TRY_CAST(y2084 AS INTEGER) AS "2084",
         TRY_CAST(y2085 AS INTEGER) AS "2085",
         TRY_CAST(y2086 AS INTEGER) AS "2086",
         TRY_CAST(y2087 AS INTEGER) AS "2087",
         TRY_CAST(y2088 AS INTEGER) AS "2088",
         TRY_CAST(y2089 AS INTEGER) AS "2089",
         TRY_CAST(y2090 AS INTEGER) AS "2090",
         TRY_CAST(y2091 AS INTEGER) AS "2091",
         TRY_CAST(y2092 AS INTEGER) AS "2092",
         TRY_CAST(y2093 AS INTEGER) AS "2093",
         TRY_CAST(y2094 AS INTEGER) AS "2094",
         TRY_CAST(y2095 AS INTEGER) AS "2095",
         TRY_CAST(y2096 AS INTEGER) AS "2096",
         TRY_CAST(y2097 AS INTEGER) AS "2097",
         TRY_CAST(y2098 AS INTEGER) AS "2098",
         TRY_CAST(y2099 AS INTEGER) AS "2099",
         TRY_CAST(y2100 AS INTEGER) AS "2100"
  FROM raw WHERE p[6] NOT IN ('EA20', 'EU27_2020') AND p[3] <> 'T')
, trend AS (
  SELECT projection, geo, CAST(year AS INTEGER) AS year, CAST(population AS BIGINT) AS population
  FROM (SELECT * FROM (SELECT projection, geo, CAST(SUM("2022") AS BIGINT) AS "2022", CAST(SUM("2023") AS BIGINT) AS "2023", CAST(SUM("2024") AS BIGINT) AS "2024", CAST(SUM("2025") AS BIGINT) AS "2025", CAST(SUM("2026") AS BIGINT) AS "2026", CAST(SUM("2027") AS BIGINT) AS "2027", CAST(SUM("2028") AS BIGINT) AS "2028", CAST(SUM("2029") AS BIGINT) AS "2029", CAST(SUM("2030") AS BIGINT) AS "2030", CAST(SUM("2031") AS BIGINT) AS "2031", CAST(SUM("2032") AS BIGINT) AS "2032", CAST(SUM("2033") AS BIGINT) AS "2033", CAST(SUM("2034") AS BIGINT) AS "2034", CAST(SUM("2035") AS BIGINT) AS "2035", CAST(SUM("2036") AS BIGINT) AS "2036", CAST(SUM("2037") AS BIGINT) AS "2037", CAST(SUM("2038") AS BIGINT) AS "2038", CAST(SUM("2039") AS BIGINT) AS "2039", CAST(SUM("2040") AS BIGINT) AS "2040", CAST(SUM("2041") AS BIGINT) AS "2041", CAST(SUM("2042") AS BIGINT) AS "2042", CAST(SUM("2043") AS BIGINT) AS "2043", CAST(SUM("2044") AS BIGINT) AS "2044", CAST(SUM("2045") AS BIGINT) AS "2045", CAST(SUM("2046") AS BIGINT) AS "2046", CAST(SUM("2047") AS BIGINT) AS "2047", CAST(SUM("2048") AS BIGINT) AS "2048", CAST(SUM("2049") AS BIGINT) AS "2049", CAST(SUM("2050") AS BIGINT) AS "2050", CAST(SUM("2051") AS BIGINT) AS "2051", CAST(SUM("2052") AS BIGINT) AS "2052", CAST(SUM("2053") AS BIGINT) AS "2053", CAST(SUM("2054") AS BIGINT) AS "2054", CAST(SUM("2055") AS BIGINT) AS "2055", CAST(SUM("2056") AS BIGINT) AS "2056", CAST(SUM("2057") AS BIGINT) AS "2057", CAST(SUM("2058") AS BIGINT) AS "2058", CAST(SUM("2059") AS BIGINT) AS "2059", CAST(SUM("2060") AS BIGINT) AS "2060", CAST(SUM("2061") AS BIGINT) AS "2061", CAST(SUM("2062") AS BIGINT) AS "2062", CAST(SUM("2063") AS BIGINT) AS "2063", CAST(SUM("2064") AS BIGINT) AS "2064", CAST(SUM("2065") AS BIGINT) AS "2065", CAST(SUM("2066") AS BIGINT) AS "2066", CAST(SUM("2067") AS BIGINT) AS "2067", CAST(SUM("2068") AS BIGINT) AS "2068", CAST(SUM("2069") AS BIGINT) AS "2069", CAST(SUM("2070") AS BIGINT) AS "2070", CAST(SUM("2071") AS BIGINT) AS "2071", CAST(SUM("2072") AS BIGINT) AS "2072", CAST(SUM("2073") AS BIGINT) AS "2073", CAST(SUM("2074") AS BIGINT) AS "2074", CAST(SUM("2075") AS BIGINT) AS "2075", CAST(SUM("2076") AS BIGINT) AS "2076", CAST(SUM("2077") AS BIGINT) AS "2077", CAST(SUM("2078") AS BIGINT) AS "2078", CAST(SUM("2079") AS BIGINT) AS "2079", CAST(SUM("2080") AS BIGINT) AS "2080", CAST(SUM("2081") AS BIGINT) AS "2081", CAST(SUM("2082") AS BIGINT) AS "2082", CAST(SUM("2083") AS BIGINT) AS "2083", CAST(SUM("2084") AS BIGINT) AS "2084", CAST(SUM("2085") AS BIGINT) AS "2085", CAST(SUM("2086") AS BIGINT) AS "2086", CAST(SUM("2087") AS BIGINT) AS "2087", CAST(SUM("2088") AS BIGINT) AS "2088", CAST(SUM("2089") AS BIGINT) AS "2089", CAST(SUM("2090") AS BIGINT) AS "2090", CAST(SUM("2091") AS BIGINT) AS "2091", CAST(SUM("2092") AS BIGINT) AS "2092", CAST(SUM("2093") AS BIGINT) AS "2093", CAST(SUM("2094") AS BIGINT) AS "2094", CAST(SUM("2095") AS BIGINT) AS "2095", CAST(SUM("2096") AS BIGINT) AS "2096", CAST(SUM("2097") AS BIGINT) AS "2097", CAST(SUM("2098") AS BIGINT) AS "2098", CAST(SUM("2099") AS BIGINT) AS "2099", CAST(SUM("2100") AS BIGINT) AS "2100" FROM clean GROUP BY projection, geo) AS src UNPIVOT INCLUDE NULLS (population FOR year IN ("2022", "2023", "2024", "2025", "2026", "2027", "2028", "2029", "2030", "2031", "2032", "2033", "2034", "2035", "2036", "2037", "2038", "2039", "2040", "2041", "2042", "2043", "2044", "2045", "2046", "2047", "2048", "2049", "2050", "2051", "2052", "2053", "2054", "2055", "2056", "2057", "2058", "2059", "2060", "2061", "2062", "2063", "2064", "2065", "2066", "2067", "2068", "2069", "2070", "2071", "2072", "2073", "2074", "2075", "2076", "2077", "2078", "2079", "2080", "2081", "2082", "2083", "2084", "2085", "2086", "2087", "2088", "2089", "2090", "2091", "2092", "2093", "2094", "2095", "2096", "2097", "2098", "2099", "2100")))),
g AS (SELECT geo, MAX(population) FILTER (WHERE year = 2022) AS pop_2022, MAX(population) FILTER (WHERE year = 2050) AS pop_2050
      FROM trend WHERE projection = 'Baseline projections' GROUP BY geo)
SELECT geo, pop_2022, pop_2050, pop_2050 - pop_2022 AS change,
       CASE WHEN pop_2022 <> 0 THEN 100.0 * (pop_2050 - pop_2022) / pop_2022 END AS change_pct FROM g
