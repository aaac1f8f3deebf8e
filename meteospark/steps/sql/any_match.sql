-- Per measure, whether any value is missing or implausible.
SELECT measure, count(row_seq) > count(value) AS any_missing,
       count(*) FILTER (CASE measure WHEN 'temperature_c' THEN abs(value) > 50 WHEN 'wind_speed_kmh' THEN value < 0
                                     WHEN 'humidity' THEN value NOT BETWEEN 0 AND 1 END) > 0 AS any_implausible
FROM unnest(['temperature_c', 'apparent_temperature_c', 'humidity', 'wind_speed_kmh', 'visibility_km',
             'pressure_millibars']) measures(measure)
LEFT JOIN observed_values USING (measure) GROUP BY measure
