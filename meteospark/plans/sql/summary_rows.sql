-- The rows of both network summaries, by table and period.
SELECT 'daily_weather' AS table_name, formatted_date::VARCHAR AS period, * EXCLUDE (formatted_date)
FROM daily_weather
UNION ALL BY NAME
SELECT 'monthly_weather' AS table_name, printf('%02d', month) AS period, * EXCLUDE (month)
FROM monthly_weather
