-- Each station's wind over 24-hour spans that start every six hours.
WITH spans AS (
  SELECT station_id, time_bucket(INTERVAL 6 HOUR, instant) - to_hours(back) AS span_start, count(*) AS messages,
         avg(wind_speed_kmh) AS avg_wind_speed_kmh, max(wind_speed_kmh) AS max_wind_speed_kmh
  FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM dated_messages WHERE wind_speed_kmh >= 0) GROUP BY ALL
)
SELECT spans.*, wind_strength
FROM spans LEFT JOIN wind_classes
  ON avg_wind_speed_kmh * 1000 / 3600 > above AND avg_wind_speed_kmh * 1000 / 3600 <= up_to
