-- The observations with one row per measure, missing values included.
SELECT * FROM typed_observations UNPIVOT INCLUDE NULLS (value FOR measure IN (
  temperature_c, apparent_temperature_c, humidity, wind_speed_kmh, visibility_km, pressure_millibars))
