-- The days whose mean temperature is missing or outside their month's range.
SELECT d.*, month
FROM daily_weather d JOIN seasonal_ranges ON month = month(formatted_date)
WHERE (avg_temperature_c BETWEEN lo AND hi) IS NOT TRUE
