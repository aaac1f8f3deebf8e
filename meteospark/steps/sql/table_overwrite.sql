-- The daily summary, with its own columns only.
SELECT * FROM daily_weather
