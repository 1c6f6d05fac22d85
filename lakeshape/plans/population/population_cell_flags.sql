-- Cell profile per year column of the raw file.
SELECT 2022 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2022, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2022, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2022, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2022, ' '), '[0-9]+') OR trim(y2022, ' ') = ':' OR regexp_full_match(trim(y2022, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2023 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2023, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2023, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2023, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2023, ' '), '[0-9]+') OR trim(y2023, ' ') = ':' OR regexp_full_match(trim(y2023, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2024 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2024, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2024, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2024, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2024, ' '), '[0-9]+') OR trim(y2024, ' ') = ':' OR regexp_full_match(trim(y2024, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2025 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2025, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2025, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2025, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2025, ' '), '[0-9]+') OR trim(y2025, ' ') = ':' OR regexp_full_match(trim(y2025, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2026 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2026, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2026, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2026, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2026, ' '), '[0-9]+') OR trim(y2026, ' ') = ':' OR regexp_full_match(trim(y2026, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2027 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2027, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2027, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2027, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2027, ' '), '[0-9]+') OR trim(y2027, ' ') = ':' OR regexp_full_match(trim(y2027, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2028 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2028, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2028, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2028, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2028, ' '), '[0-9]+') OR trim(y2028, ' ') = ':' OR regexp_full_match(trim(y2028, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2029 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2029, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2029, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2029, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2029, ' '), '[0-9]+') OR trim(y2029, ' ') = ':' OR regexp_full_match(trim(y2029, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2030 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2030, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2030, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2030, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2030, ' '), '[0-9]+') OR trim(y2030, ' ') = ':' OR regexp_full_match(trim(y2030, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2031 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2031, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2031, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2031, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2031, ' '), '[0-9]+') OR trim(y2031, ' ') = ':' OR regexp_full_match(trim(y2031, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2032 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2032, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2032, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2032, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2032, ' '), '[0-9]+') OR trim(y2032, ' ') = ':' OR regexp_full_match(trim(y2032, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2033 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2033, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2033, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2033, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2033, ' '), '[0-9]+') OR trim(y2033, ' ') = ':' OR regexp_full_match(trim(y2033, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2034 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2034, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2034, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2034, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2034, ' '), '[0-9]+') OR trim(y2034, ' ') = ':' OR regexp_full_match(trim(y2034, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2035 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2035, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2035, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2035, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2035, ' '), '[0-9]+') OR trim(y2035, ' ') = ':' OR regexp_full_match(trim(y2035, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2036 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2036, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2036, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2036, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2036, ' '), '[0-9]+') OR trim(y2036, ' ') = ':' OR regexp_full_match(trim(y2036, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2037 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2037, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2037, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2037, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2037, ' '), '[0-9]+') OR trim(y2037, ' ') = ':' OR regexp_full_match(trim(y2037, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2038 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2038, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2038, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2038, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2038, ' '), '[0-9]+') OR trim(y2038, ' ') = ':' OR regexp_full_match(trim(y2038, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2039 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2039, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2039, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2039, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2039, ' '), '[0-9]+') OR trim(y2039, ' ') = ':' OR regexp_full_match(trim(y2039, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2040 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2040, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2040, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2040, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2040, ' '), '[0-9]+') OR trim(y2040, ' ') = ':' OR regexp_full_match(trim(y2040, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2041 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2041, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2041, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2041, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2041, ' '), '[0-9]+') OR trim(y2041, ' ') = ':' OR regexp_full_match(trim(y2041, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2042 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2042, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2042, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2042, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2042, ' '), '[0-9]+') OR trim(y2042, ' ') = ':' OR regexp_full_match(trim(y2042, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2043 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2043, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2043, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2043, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2043, ' '), '[0-9]+') OR trim(y2043, ' ') = ':' OR regexp_full_match(trim(y2043, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2044 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2044, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2044, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2044, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2044, ' '), '[0-9]+') OR trim(y2044, ' ') = ':' OR regexp_full_match(trim(y2044, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2045 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2045, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2045, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2045, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2045, ' '), '[0-9]+') OR trim(y2045, ' ') = ':' OR regexp_full_match(trim(y2045, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2046 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2046, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2046, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2046, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2046, ' '), '[0-9]+') OR trim(y2046, ' ') = ':' OR regexp_full_match(trim(y2046, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2047 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2047, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2047, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2047, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2047, ' '), '[0-9]+') OR trim(y2047, ' ') = ':' OR regexp_full_match(trim(y2047, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2048 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2048, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2048, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2048, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2048, ' '), '[0-9]+') OR trim(y2048, ' ') = ':' OR regexp_full_match(trim(y2048, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2049 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2049, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2049, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2049, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2049, ' '), '[0-9]+') OR trim(y2049, ' ') = ':' OR regexp_full_match(trim(y2049, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2050 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2050, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2050, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2050, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2050, ' '), '[0-9]+') OR trim(y2050, ' ') = ':' OR regexp_full_match(trim(y2050, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2051 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2051, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2051, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2051, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2051, ' '), '[0-9]+') OR trim(y2051, ' ') = ':' OR regexp_full_match(trim(y2051, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2052 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2052, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2052, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2052, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2052, ' '), '[0-9]+') OR trim(y2052, ' ') = ':' OR regexp_full_match(trim(y2052, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2053 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2053, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2053, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2053, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2053, ' '), '[0-9]+') OR trim(y2053, ' ') = ':' OR regexp_full_match(trim(y2053, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2054 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2054, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2054, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2054, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2054, ' '), '[0-9]+') OR trim(y2054, ' ') = ':' OR regexp_full_match(trim(y2054, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2055 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2055, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2055, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2055, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2055, ' '), '[0-9]+') OR trim(y2055, ' ') = ':' OR regexp_full_match(trim(y2055, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2056 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2056, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2056, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2056, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2056, ' '), '[0-9]+') OR trim(y2056, ' ') = ':' OR regexp_full_match(trim(y2056, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2057 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2057, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2057, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2057, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2057, ' '), '[0-9]+') OR trim(y2057, ' ') = ':' OR regexp_full_match(trim(y2057, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2058 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2058, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2058, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2058, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2058, ' '), '[0-9]+') OR trim(y2058, ' ') = ':' OR regexp_full_match(trim(y2058, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2059 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2059, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2059, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2059, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2059, ' '), '[0-9]+') OR trim(y2059, ' ') = ':' OR regexp_full_match(trim(y2059, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2060 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2060, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2060, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2060, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2060, ' '), '[0-9]+') OR trim(y2060, ' ') = ':' OR regexp_full_match(trim(y2060, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2061 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2061, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2061, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2061, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2061, ' '), '[0-9]+') OR trim(y2061, ' ') = ':' OR regexp_full_match(trim(y2061, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2062 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2062, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2062, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2062, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2062, ' '), '[0-9]+') OR trim(y2062, ' ') = ':' OR regexp_full_match(trim(y2062, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2063 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2063, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2063, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2063, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2063, ' '), '[0-9]+') OR trim(y2063, ' ') = ':' OR regexp_full_match(trim(y2063, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2064 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2064, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2064, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2064, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2064, ' '), '[0-9]+') OR trim(y2064, ' ') = ':' OR regexp_full_match(trim(y2064, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2065 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2065, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2065, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2065, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2065, ' '), '[0-9]+') OR trim(y2065, ' ') = ':' OR regexp_full_match(trim(y2065, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2066 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2066, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2066, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2066, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2066, ' '), '[0-9]+') OR trim(y2066, ' ') = ':' OR regexp_full_match(trim(y2066, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2067 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2067, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2067, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2067, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2067, ' '), '[0-9]+') OR trim(y2067, ' ') = ':' OR regexp_full_match(trim(y2067, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2068 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2068, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2068, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2068, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2068, ' '), '[0-9]+') OR trim(y2068, ' ') = ':' OR regexp_full_match(trim(y2068, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2069 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2069, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2069, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2069, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2069, ' '), '[0-9]+') OR trim(y2069, ' ') = ':' OR regexp_full_match(trim(y2069, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2070 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2070, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2070, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2070, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2070, ' '), '[0-9]+') OR trim(y2070, ' ') = ':' OR regexp_full_match(trim(y2070, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2071 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2071, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2071, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2071, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2071, ' '), '[0-9]+') OR trim(y2071, ' ') = ':' OR regexp_full_match(trim(y2071, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2072 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2072, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2072, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2072, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2072, ' '), '[0-9]+') OR trim(y2072, ' ') = ':' OR regexp_full_match(trim(y2072, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2073 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2073, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2073, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2073, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2073, ' '), '[0-9]+') OR trim(y2073, ' ') = ':' OR regexp_full_match(trim(y2073, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2074 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2074, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2074, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2074, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2074, ' '), '[0-9]+') OR trim(y2074, ' ') = ':' OR regexp_full_match(trim(y2074, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2075 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2075, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2075, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2075, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2075, ' '), '[0-9]+') OR trim(y2075, ' ') = ':' OR regexp_full_match(trim(y2075, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2076 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2076, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2076, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2076, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2076, ' '), '[0-9]+') OR trim(y2076, ' ') = ':' OR regexp_full_match(trim(y2076, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2077 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2077, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2077, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2077, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2077, ' '), '[0-9]+') OR trim(y2077, ' ') = ':' OR regexp_full_match(trim(y2077, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2078 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2078, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2078, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2078, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2078, ' '), '[0-9]+') OR trim(y2078, ' ') = ':' OR regexp_full_match(trim(y2078, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2079 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2079, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2079, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2079, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2079, ' '), '[0-9]+') OR trim(y2079, ' ') = ':' OR regexp_full_match(trim(y2079, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2080 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2080, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2080, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2080, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2080, ' '), '[0-9]+') OR trim(y2080, ' ') = ':' OR regexp_full_match(trim(y2080, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2081 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2081, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2081, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2081, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2081, ' '), '[0-9]+') OR trim(y2081, ' ') = ':' OR regexp_full_match(trim(y2081, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2082 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2082, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2082, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2082, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2082, ' '), '[0-9]+') OR trim(y2082, ' ') = ':' OR regexp_full_match(trim(y2082, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2083 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2083, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2083, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2083, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2083, ' '), '[0-9]+') OR trim(y2083, ' ') = ':' OR regexp_full_match(trim(y2083, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2084 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2084, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2084, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2084, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2084, ' '), '[0-9]+') OR trim(y2084, ' ') = ':' OR regexp_full_match(trim(y2084, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2085 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2085, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2085, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2085, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2085, ' '), '[0-9]+') OR trim(y2085, ' ') = ':' OR regexp_full_match(trim(y2085, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2086 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2086, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2086, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2086, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2086, ' '), '[0-9]+') OR trim(y2086, ' ') = ':' OR regexp_full_match(trim(y2086, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2087 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2087, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2087, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2087, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2087, ' '), '[0-9]+') OR trim(y2087, ' ') = ':' OR regexp_full_match(trim(y2087, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2088 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2088, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2088, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2088, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2088, ' '), '[0-9]+') OR trim(y2088, ' ') = ':' OR regexp_full_match(trim(y2088, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2089 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2089, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2089, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2089, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2089, ' '), '[0-9]+') OR trim(y2089, ' ') = ':' OR regexp_full_match(trim(y2089, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2090 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2090, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2090, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2090, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2090, ' '), '[0-9]+') OR trim(y2090, ' ') = ':' OR regexp_full_match(trim(y2090, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2091 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2091, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2091, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2091, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2091, ' '), '[0-9]+') OR trim(y2091, ' ') = ':' OR regexp_full_match(trim(y2091, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2092 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2092, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2092, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2092, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2092, ' '), '[0-9]+') OR trim(y2092, ' ') = ':' OR regexp_full_match(trim(y2092, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2093 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2093, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2093, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2093, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2093, ' '), '[0-9]+') OR trim(y2093, ' ') = ':' OR regexp_full_match(trim(y2093, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2094 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2094, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2094, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2094, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2094, ' '), '[0-9]+') OR trim(y2094, ' ') = ':' OR regexp_full_match(trim(y2094, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2095 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2095, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2095, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2095, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2095, ' '), '[0-9]+') OR trim(y2095, ' ') = ':' OR regexp_full_match(trim(y2095, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2096 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2096, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2096, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2096, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2096, ' '), '[0-9]+') OR trim(y2096, ' ') = ':' OR regexp_full_match(trim(y2096, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2097 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2097, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2097, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2097, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2097, ' '), '[0-9]+') OR trim(y2097, ' ') = ':' OR regexp_full_match(trim(y2097, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2098 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2098, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2098, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2098, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2098, ' '), '[0-9]+') OR trim(y2098, ' ') = ':' OR regexp_full_match(trim(y2098, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2099 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2099, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2099, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2099, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2099, ' '), '[0-9]+') OR trim(y2099, ' ') = ':' OR regexp_full_match(trim(y2099, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
UNION ALL
SELECT 2100 AS year, COUNT(*) FILTER (WHERE regexp_full_match(trim(y2100, ' '), '[0-9]+')) AS plain,
       COUNT(*) FILTER (WHERE trim(y2100, ' ') = ':') AS missing,
       COUNT(*) FILTER (WHERE regexp_full_match(trim(y2100, ' '), '[0-9]+ +[A-Za-z]+')) AS flagged,
       COUNT(*) - COUNT(*) FILTER (WHERE regexp_full_match(trim(y2100, ' '), '[0-9]+') OR trim(y2100, ' ') = ':' OR regexp_full_match(trim(y2100, ' '), '[0-9]+ +[A-Za-z]+')) AS other
FROM population_projection
