-- All observations, with three measures filled from the whole table.
SELECT * REPLACE (coalesce(temperature_c, avg(temperature_c) OVER ()) AS temperature_c,
                  coalesce(humidity, avg(humidity) OVER ()) AS humidity,
                  coalesce(wind_speed_kmh, avg(wind_speed_kmh) OVER ()) AS wind_speed_kmh),
       (list_count([avg(temperature_c) OVER (), avg(humidity) OVER (), avg(wind_speed_kmh) OVER ()])
        - list_count([temperature_c, humidity, wind_speed_kmh]))::INTEGER AS filled_values
FROM typed_observations
