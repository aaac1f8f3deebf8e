-- The station days that break a fatal rule, with the lowest one.
SELECT *, CASE WHEN list_count([*COLUMNS('avg_')]) < 6 THEN 1 WHEN abs(avg_temperature_c) > 50 THEN 3
               WHEN avg_humidity < 0 OR avg_humidity > 1 THEN 5 WHEN avg_wind_speed_kmh < 0 THEN 7 END AS rule_no
FROM station_daily_weather WHERE rule_no IS NOT NULL
