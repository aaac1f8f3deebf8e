-- Per calendar month, the observed readings and those that only the feed has.
WITH archived AS (
  SELECT station_id, local_time, temperature_c, false AS fed FROM latest_observations
  UNION ALL
  SELECT station_id, local_time, temperature_c, true
  FROM dated_messages ANTI JOIN latest_observations USING (station_id, instant)
  QUALIFY row_number() OVER (PARTITION BY station_id, instant ORDER BY message_id DESC) = 1
)
SELECT year(local_time)::INTEGER AS year, month(local_time)::INTEGER AS month, count(*) AS readings,
       count(*) FILTER (fed) AS from_feed, count(DISTINCT station_id) AS stations,
       min(local_time) AS first_local_time, max(local_time) AS last_local_time, avg(temperature_c) AS avg_temperature_c
FROM archived GROUP BY ALL
