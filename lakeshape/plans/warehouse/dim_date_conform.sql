-- Rows of dim_date meeting every rule, in the declared types.
SELECT CAST("DateKey" AS INTEGER) AS "DateKey", CAST("DateAltKey" AS DATE) AS "DateAltKey", CAST("DayOfWeek" AS INTEGER) AS "DayOfWeek", CAST("WeekDayName" AS VARCHAR) AS "WeekDayName", CAST("DayOfMonth" AS INTEGER) AS "DayOfMonth", CAST("Month" AS INTEGER) AS "Month", CAST("MonthName" AS VARCHAR) AS "MonthName", CAST("Year" AS INTEGER) AS "Year"
FROM dim_date
WHERE NOT (coalesce("DateKey" IS NULL, false) OR coalesce("DateAltKey" IS NULL, false) OR coalesce("DayOfWeek" IS NULL, false) OR coalesce("DayOfMonth" IS NULL, false) OR coalesce("Month" IS NULL, false) OR coalesce("Year" IS NULL, false) OR coalesce(length("WeekDayName") > 10, false) OR coalesce(length("MonthName") > 12, false))
