-- Each dated temperature beside the mean of its month of year.
SELECT row_seq, month, temperature_c, avg(temperature_c) OVER (PARTITION BY month) AS mean_temperature_c
FROM typed_observations WHERE dated
