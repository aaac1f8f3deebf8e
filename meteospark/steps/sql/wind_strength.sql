-- The class of each wind speed.
SELECT row_seq, wind_speed_kmh, wind_strength
FROM kmh_to_ms LEFT JOIN wind_classes ON wind_speed_ms > above AND wind_speed_ms <= up_to
