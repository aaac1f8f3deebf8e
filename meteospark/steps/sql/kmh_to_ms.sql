-- Each wind speed in metres per second.
SELECT row_seq, wind_speed_kmh, wind_speed_kmh * 1000 / 3600 AS wind_speed_ms FROM typed_observations
