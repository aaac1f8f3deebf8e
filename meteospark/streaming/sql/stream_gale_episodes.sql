-- Each station's messages above 17.1 m/s, grouped while they are at most twelve hours apart.
WITH gales AS (
  SELECT *, instant > lag(instant) OVER (PARTITION BY station_id ORDER BY instant) + INTERVAL 12 HOUR AS starts
  FROM dated_messages WHERE wind_speed_kmh * 1000 / 3600 > 17.1
)
SELECT station_id, min(instant) AS episode_start, max(instant) AS episode_end, count(*) AS messages,
       max(wind_speed_kmh) AS peak_wind_kmh
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY instant) AS episode FROM gales)
GROUP BY station_id, episode
