-- The station days by zone and month, zone and year, zone, and all together.
WITH days AS (
  SELECT d.*, coalesce(climate_zone, 'unknown') AS climate_zone,
         year(formatted_date)::INTEGER AS year, month(formatted_date)::INTEGER AS month
  FROM station_daily_weather d LEFT JOIN stations USING (station_id)
)
SELECT CASE WHEN climate_zone IS NULL THEN 'all' WHEN year IS NULL THEN 'zone' WHEN month IS NULL THEN 'year'
            ELSE 'month' END AS grain,
       climate_zone, year, month, count(DISTINCT station_id) AS stations, count(*) AS station_days,
       avg(avg_temperature_c) AS avg_temperature_c, avg(avg_humidity) AS avg_humidity,
       avg(avg_wind_speed_kmh) AS avg_wind_speed_kmh
FROM days GROUP BY ROLLUP (climate_zone, year, month) HAVING count(*) > 0
