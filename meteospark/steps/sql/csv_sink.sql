-- The station days, which writing and reading them as CSV leaves unchanged.
SELECT * FROM station_daily_weather
