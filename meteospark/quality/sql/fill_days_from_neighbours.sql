-- The dates that a station's record lacks, estimated from each neighbour and its mean difference from the station.
WITH known AS (
  SELECT station_id, formatted_date, avg_temperature_c AS t
  FROM station_daily_weather WHERE avg_temperature_c BETWEEN -50 AND 50
), differences AS (
  SELECT own.station_id, neighbour_id, avg(own.t - other.t) AS difference
  FROM known own JOIN nearest_stations USING (station_id)
  JOIN known other ON other.station_id = neighbour_id AND other.formatted_date = own.formatted_date
  GROUP BY ALL HAVING count(*) >= 20
), estimates AS (
  SELECT d.station_id, formatted_date, count(*)::INTEGER AS neighbours, median(t + difference) AS estimated_c
  FROM differences d JOIN known ON known.station_id = neighbour_id GROUP BY ALL
), calendars AS (
  SELECT station_id, unnest(range(min(formatted_date), max(formatted_date), INTERVAL 1 DAY))::DATE AS formatted_date
  FROM known GROUP BY station_id
)
SELECT station_id, formatted_date, coalesce(neighbours, 0) AS neighbours, estimated_c
FROM calendars LEFT JOIN estimates USING (station_id, formatted_date) ANTI JOIN known USING (station_id, formatted_date)
