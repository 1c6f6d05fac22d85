-- dim_date summarized by the model's default rules.
SELECT "DateAltKey", "WeekDayName", "MonthName", CAST(SUM("DateKey") AS BIGINT) AS "DateKey", CAST(SUM("DayOfWeek") AS BIGINT) AS "DayOfWeek", CAST(SUM("DayOfMonth") AS BIGINT) AS "DayOfMonth", CAST(SUM("Month") AS BIGINT) AS "Month", CAST(SUM("Year") AS BIGINT) AS "Year"
FROM dim_date
GROUP BY "DateAltKey", "WeekDayName", "MonthName"
