-- Per zone, month of year and local hour, the mean of the stations' own means.
WITH per_station AS (
  SELECT station_id, month, hour(local_time)::INTEGER AS local_hour, count(*) AS n,
         avg(temperature_c) AS t, avg(humidity) AS h, avg(wind_speed_kmh) AS w
  FROM latest_observations GROUP BY ALL
)
SELECT coalesce(climate_zone, 'unknown') AS climate_zone, month, local_hour, sum(n)::BIGINT AS readings,
       count(*) AS stations, avg(t) AS avg_temperature_c, avg(h) AS avg_humidity, avg(w) AS avg_wind_speed_kmh
FROM per_station LEFT JOIN stations USING (station_id) GROUP BY ALL
