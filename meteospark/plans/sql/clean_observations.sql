-- The dated observations, filled from the station's own month of year; of equal rows, the last.
WITH filled AS (
  SELECT row_seq, station_id, formatted_date, month, precip_type,
         coalesce(o.temperature_c, avg(o.temperature_c) OVER m) AS temperature_c,
         apparent_temperature_c,
         coalesce(o.humidity, avg(o.humidity) OVER m) AS humidity,
         coalesce(o.wind_speed_kmh, avg(o.wind_speed_kmh) OVER m) AS wind_speed_kmh,
         coalesce(o.visibility_km, avg(o.visibility_km) OVER m) AS visibility_km,
         coalesce(o.pressure_millibars, avg(o.pressure_millibars) OVER m) AS pressure_millibars,
         note,
         list_count([o.temperature_c, o.humidity, o.wind_speed_kmh, o.visibility_km, o.pressure_millibars]) AS had
  FROM typed_observations o WHERE dated
  WINDOW m AS (PARTITION BY station_id, month)
)
SELECT * EXCLUDE (had),
       (list_count([temperature_c, humidity, wind_speed_kmh, visibility_km, pressure_millibars]) - had)::INTEGER
         AS filled_values
FROM filled
QUALIFY row_number() OVER (
  PARTITION BY station_id, formatted_date, precip_type, temperature_c, apparent_temperature_c, humidity,
               wind_speed_kmh, visibility_km, pressure_millibars, note
  ORDER BY row_seq DESC) = 1
