-- Per UTC hour, figures from the messages received within six hours, and the number of later ones.
SELECT date_trunc('hour', instant) AS hour_start, count(*) FILTER (timely) AS timely_messages,
       count(*) FILTER (NOT timely) AS late_messages, count(DISTINCT station_id) FILTER (timely) AS stations,
       avg(temperature_c) FILTER (timely) AS avg_temperature_c
FROM (SELECT *, epoch_us(received_at) <= epoch_us(instant + INTERVAL 6 HOUR) AS timely FROM dated_messages)
GROUP BY ALL
