-- The rows of both station summaries, numbered in the order of their keys.
SELECT 'station_daily_weather' AS table_name, row_number() OVER (ORDER BY station_id, formatted_date) AS id,
       station_id, formatted_date::VARCHAR AS period, avg_temperature_c
FROM station_daily_weather
UNION ALL
SELECT 'station_monthly_weather', row_number() OVER (ORDER BY station_id, month),
       station_id, printf('%02d', month), avg_temperature_c
FROM station_monthly_weather
