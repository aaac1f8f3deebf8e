-- How many summary rows break each rule; the lowest broken one among 1 to 7 stops the run.
WITH counts AS (
  SELECT unnest([1, 3, 5, 7, 8]) AS rule_no, 'daily' AS summary, unnest([
    count(*) FILTER (list_count([*COLUMNS('avg_')]) < 6),
    count(*) FILTER (avg_temperature_c NOT BETWEEN -50 AND 50),
    count(*) FILTER (avg_humidity NOT BETWEEN 0 AND 1),
    count(*) FILTER (avg_wind_speed_kmh < 0),
    count(*) FILTER ((avg_temperature_c BETWEEN lo AND hi) IS NOT TRUE)]) AS violations
  FROM daily_weather JOIN seasonal_ranges ON month = month(formatted_date)
  UNION ALL
  SELECT unnest([2, 4, 6]), 'monthly', unnest([
    count(*) FILTER (list_count([avg_temperature_c, avg_humidity, avg_visibility_km, avg_pressure_millibars]) < 4),
    count(*) FILTER (avg_temperature_c NOT BETWEEN -50 AND 50),
    count(*) FILTER (avg_humidity NOT BETWEEN 0 AND 1)])
  FROM monthly_weather
)
SELECT *, rule_no IS NOT DISTINCT FROM min(rule_no) FILTER (violations > 0 AND rule_no < 8) OVER () AS stops_run
FROM counts
