-- The station days in the order of their key.
SELECT * FROM station_daily_weather ORDER BY station_id, formatted_date
