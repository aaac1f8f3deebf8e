-- The dated observations after the strict fill.
SELECT row_seq, station_id, formatted_date, month, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, visibility_km, pressure_millibars, note
FROM filled_overall WHERE dated
