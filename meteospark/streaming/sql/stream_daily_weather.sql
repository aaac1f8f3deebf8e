-- Each station's daily summary of the whole feed.
WITH cleaned AS (
  SELECT DISTINCT station_id, formatted_date, precip_type, note,
         coalesce(temperature_c, avg(temperature_c) OVER m) AS temperature_c,
         apparent_temperature_c,
         coalesce(humidity, avg(humidity) OVER m) AS humidity,
         coalesce(wind_speed_kmh, avg(wind_speed_kmh) OVER m) AS wind_speed_kmh,
         coalesce(visibility_km, avg(visibility_km) OVER m) AS visibility_km,
         coalesce(pressure_millibars, avg(pressure_millibars) OVER m) AS pressure_millibars
  FROM dated_messages WINDOW m AS (PARTITION BY station_id, month)
), means AS (
  SELECT station_id, formatted_date, avg(COLUMNS(* EXCLUDE (station_id, formatted_date, precip_type, note))) AS 'avg_\0'
  FROM cleaned GROUP BY station_id, formatted_date
)
SELECT means.*, wind_strength
FROM means LEFT JOIN wind_classes
  ON avg_wind_speed_kmh * 1000 / 3600 > above AND avg_wind_speed_kmh * 1000 / 3600 <= up_to
