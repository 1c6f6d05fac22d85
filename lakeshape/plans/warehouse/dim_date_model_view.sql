-- dim_date in the reporting model's types.
SELECT TRY_CAST("DateKey" AS BIGINT) AS "DateKey", TRY_CAST("DateAltKey" AS TIMESTAMP) AS "DateAltKey", TRY_CAST("DayOfWeek" AS BIGINT) AS "DayOfWeek", TRY_CAST("WeekDayName" AS VARCHAR) AS "WeekDayName", TRY_CAST("DayOfMonth" AS BIGINT) AS "DayOfMonth", TRY_CAST("Month" AS BIGINT) AS "Month", TRY_CAST("MonthName" AS VARCHAR) AS "MonthName", TRY_CAST("Year" AS BIGINT) AS "Year"
FROM dim_date
