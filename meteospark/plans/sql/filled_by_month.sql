-- The dated observations, with five measures filled from the month of year over all stations.
SELECT row_seq, station_id, formatted_date, month, precip_type,
       coalesce(temperature_c, avg(temperature_c) OVER m) AS temperature_c,
       apparent_temperature_c,
       coalesce(humidity, avg(humidity) OVER m) AS humidity,
       coalesce(wind_speed_kmh, avg(wind_speed_kmh) OVER m) AS wind_speed_kmh,
       coalesce(visibility_km, avg(visibility_km) OVER m) AS visibility_km,
       coalesce(pressure_millibars, avg(pressure_millibars) OVER m) AS pressure_millibars,
       note
FROM typed_observations WHERE dated
WINDOW m AS (PARTITION BY month)
