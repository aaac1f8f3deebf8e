-- The median slope over all pairs of a station's plausible days in the same month of different years.
WITH kept AS (
  SELECT station_id, year(formatted_date) AS year, month(formatted_date) AS month, measure, value
  FROM station_daily_weather UNPIVOT (value FOR measure IN (avg_temperature_c, avg_humidity, avg_wind_speed_kmh))
  WHERE CASE measure WHEN 'avg_temperature_c' THEN value BETWEEN -50 AND 50
                     WHEN 'avg_humidity' THEN value BETWEEN 0 AND 1 ELSE value >= 0 END
), slopes AS (
  SELECT station_id, measure, if(abs(b.value - a.value) < 1e-9, 0, b.value - a.value) / (b.year - a.year) AS slope
  FROM kept a JOIN kept b USING (station_id, measure, month) WHERE a.year < b.year
)
SELECT station_id, measure, count(*) AS pairs, count(*) FILTER (slope > 0) AS rising_pairs,
       count(*) FILTER (slope < 0) AS falling_pairs, median(slope) AS slope_per_year
FROM slopes GROUP BY ALL
