-- The readings after each was deleted, replaced or inserted by its latest correction.
SELECT station_id, instant, local_time, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, visibility_km, pressure_millibars, note, origin
FROM (
  SELECT *, 'original' AS origin FROM latest_observations ANTI JOIN latest_corrections USING (station_id, instant)
  UNION ALL BY NAME
  SELECT c.*, if(o.row_seq IS NULL, 'inserted', 'updated') AS origin
  FROM latest_corrections c LEFT JOIN latest_observations o USING (station_id, instant) WHERE NOT withdrawn
)
