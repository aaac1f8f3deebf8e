-- How many of each station's summary rows break each rule.
SELECT station_id, unnest([1, 3, 5, 7, 8]) AS rule_no, unnest([
  count(*) FILTER (list_count([*COLUMNS('avg_')]) < 6),
  count(*) FILTER (avg_temperature_c NOT BETWEEN -50 AND 50),
  count(*) FILTER (avg_humidity NOT BETWEEN 0 AND 1),
  count(*) FILTER (avg_wind_speed_kmh < 0),
  count(*) FILTER ((avg_temperature_c BETWEEN lo AND hi) IS NOT TRUE)]) AS violations
FROM station_daily_weather JOIN seasonal_ranges ON month = month(formatted_date) GROUP BY station_id
UNION ALL
SELECT station_id, unnest([2, 4, 6]), unnest([
  count(*) FILTER (list_count([avg_temperature_c, avg_humidity, avg_visibility_km, avg_pressure_millibars]) < 4),
  count(*) FILTER (avg_temperature_c NOT BETWEEN -50 AND 50),
  count(*) FILTER (avg_humidity NOT BETWEEN 0 AND 1)])
FROM station_monthly_weather GROUP BY station_id
