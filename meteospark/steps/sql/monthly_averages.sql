-- Each month of year's means of the uncleaned observations.
SELECT month, avg(COLUMNS('^(.*temperature_c|humidity|visibility_km|pressure_millibars)$')) AS 'avg_\0'
FROM typed_observations WHERE dated GROUP BY month
