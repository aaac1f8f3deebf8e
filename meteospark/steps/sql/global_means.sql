-- The overall means of the three measures that the strict profile fills.
SELECT avg(COLUMNS(['temperature_c', 'humidity', 'wind_speed_kmh'])) AS 'mean_\0' FROM typed_observations
