-- Each station's daily temperature figures over the corrected readings.
SELECT station_id, local_time::DATE AS formatted_date, count(*) AS readings,
       count(*) FILTER (origin != 'original') AS corrected_readings, avg(temperature_c) AS avg_temperature_c,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c
FROM merge_corrections GROUP BY ALL
