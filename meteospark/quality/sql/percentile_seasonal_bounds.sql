-- Per zone and month of year, the 1st, 50th and 99th percentile of the daily mean temperatures.
SELECT climate_zone, month(formatted_date)::INTEGER AS month, count(*) AS station_days,
       quantile_cont(avg_temperature_c, 0.01) AS lo_c, quantile_cont(avg_temperature_c, 0.5) AS median_c,
       quantile_cont(avg_temperature_c, 0.99) AS hi_c
FROM station_daily_weather JOIN stations USING (station_id)
WHERE avg_temperature_c IS NOT NULL AND climate_zone IS NOT NULL GROUP BY ALL
