-- Each station's days under the strict profile, and whether they pass the daily rules.
WITH cleaned AS (
  SELECT DISTINCT station_id, formatted_date, precip_type, note,
         coalesce(temperature_c, avg(temperature_c) OVER s) AS temperature_c,
         apparent_temperature_c,
         coalesce(humidity, avg(humidity) OVER s) AS humidity,
         coalesce(wind_speed_kmh, avg(wind_speed_kmh) OVER s) AS wind_speed_kmh,
         visibility_km, pressure_millibars
  FROM typed_observations WINDOW s AS (PARTITION BY station_id)
), means AS (
  SELECT station_id, formatted_date, avg(COLUMNS(* EXCLUDE (station_id, formatted_date, precip_type, note))) AS 'avg_\0'
  FROM cleaned WHERE formatted_date IS NOT NULL GROUP BY station_id, formatted_date
)
SELECT means.*, wind_strength, avg_temperature_c BETWEEN lo AND hi AS in_season,
       list_count([*COLUMNS('avg_')]) = 6 AND abs(avg_temperature_c) <= 50 AND avg_humidity BETWEEN 0 AND 1
         AND avg_wind_speed_kmh >= 0 AS sound
FROM means JOIN seasonal_ranges ON month = month(formatted_date)
LEFT JOIN wind_classes ON avg_wind_speed_kmh * 1000 / 3600 > above AND avg_wind_speed_kmh * 1000 / 3600 <= up_to
