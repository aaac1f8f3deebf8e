-- The ten earliest days.
SELECT * FROM daily_weather ORDER BY formatted_date LIMIT 10
