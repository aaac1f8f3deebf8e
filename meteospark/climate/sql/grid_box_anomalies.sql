-- The mean anomaly of the plausible station days in each box of five by five degrees, by date.
WITH anomalies AS (
  SELECT station_id, formatted_date,
         avg_temperature_c - avg(avg_temperature_c) OVER (PARTITION BY station_id, month(formatted_date)) AS anomaly
  FROM station_daily_weather WHERE avg_temperature_c BETWEEN -50 AND 50
)
SELECT if(latitude = 90, 87.5, 5 * floor(latitude / 5) + 2.5) AS box_latitude,
       if(longitude = 180, -177.5, 5 * floor(longitude / 5) + 2.5) AS box_longitude,
       formatted_date, count(*) AS stations, avg(anomaly) AS anomaly_c
FROM anomalies JOIN located_stations USING (station_id) GROUP BY ALL
