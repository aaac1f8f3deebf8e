-- The dated observations, with date and month in place of the timestamp text.
SELECT row_seq, station_id, formatted_date, month, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, visibility_km, pressure_millibars, note
FROM typed_observations WHERE dated
