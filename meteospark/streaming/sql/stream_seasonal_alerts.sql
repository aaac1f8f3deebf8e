-- The messages outside their zone's limits, which fall back on the defaults.
SELECT message_id, station_id, instant, temperature_c, coalesce(zone_lo, lo) AS lo_c, coalesce(zone_hi, hi) AS hi_c
FROM dated_messages JOIN seasonal_ranges USING (month)
LEFT JOIN stations USING (station_id) LEFT JOIN newest_zone_bounds USING (climate_zone, month)
WHERE temperature_c < lo_c OR temperature_c > hi_c
