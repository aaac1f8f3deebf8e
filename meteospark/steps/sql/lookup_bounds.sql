-- Each date's mean temperature beside its month's limits.
SELECT formatted_date, avg_temperature_c, lo AS lo_c, hi AS hi_c
FROM daily_weather JOIN seasonal_ranges ON month = month(formatted_date)
