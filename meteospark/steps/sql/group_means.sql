-- The mean of each fillable measure per month of year.
SELECT month, avg(COLUMNS(['temperature_c', 'humidity', 'wind_speed_kmh', 'visibility_km', 'pressure_millibars']))
         AS 'mean_\0'
FROM typed_observations WHERE dated GROUP BY month
