-- One message per station and instant: the one with the highest id.
SELECT station_id, instant, message_id, local_time, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, visibility_km, pressure_millibars, note
FROM dated_messages
QUALIFY row_number() OVER (PARTITION BY station_id, instant ORDER BY message_id DESC) = 1
