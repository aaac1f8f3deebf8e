-- The station days without a temperature, or outside their zone's limits, which fall back on the defaults.
SELECT station_id, formatted_date, climate_zone, avg_temperature_c,
       coalesce(zone_lo, lo) AS lo_c, coalesce(zone_hi, hi) AS hi_c,
       CASE WHEN avg_temperature_c IS NULL THEN 'missing' WHEN avg_temperature_c < lo_c THEN 'low'
            WHEN avg_temperature_c > hi_c THEN 'high' END AS reason
FROM station_daily_weather JOIN seasonal_ranges ON month = month(formatted_date)
LEFT JOIN stations USING (station_id) LEFT JOIN newest_zone_bounds USING (climate_zone, month)
WHERE reason IS NOT NULL
