-- Each station day's departure from the station's mean for that month of year.
SELECT station_id, formatted_date, avg_temperature_c,
       avg(avg_temperature_c) OVER (PARTITION BY station_id, month(formatted_date)) AS normal_c,
       avg_temperature_c - normal_c AS anomaly_c
FROM station_daily_weather WHERE avg_temperature_c IS NOT NULL
