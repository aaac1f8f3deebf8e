-- Each station's calendar months over its cleaned rows, beside the same month a year earlier.
WITH leaders AS (
  SELECT station_id, year(formatted_date) AS year, month, precip_type
  FROM clean_observations WHERE precip_type IS NOT NULL GROUP BY 1, 2, 3, 4
  QUALIFY rank() OVER (PARTITION BY station_id, year, month ORDER BY count(*) DESC) = 1
), modes AS (
  SELECT station_id, year, month, min(precip_type) AS mode_precip_type FROM leaders GROUP BY ALL HAVING count(*) = 1
), months AS (
  SELECT station_id, year(formatted_date)::INTEGER AS year, month, count(*) AS readings,
         avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity
  FROM clean_observations GROUP BY ALL
)
SELECT m.*, mode_precip_type, p.avg_temperature_c AS previous_temperature_c
FROM months m LEFT JOIN modes USING (station_id, year, month)
LEFT JOIN months p ON p.station_id = m.station_id AND p.year = m.year - 1 AND p.month = m.month
