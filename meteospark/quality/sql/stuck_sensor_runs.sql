-- Runs of at least four equal values of temperature, wind or pressure.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY instant)
            - row_number() OVER (PARTITION BY station_id, measure, value ORDER BY instant) AS run
  FROM latest_observations UNPIVOT (value FOR measure IN (temperature_c, wind_speed_kmh, pressure_millibars))
)
SELECT station_id, measure, min(instant) AS run_start, max(instant) AS run_end, count(*) AS readings,
       value AS stuck_value
FROM numbered GROUP BY station_id, measure, value, run HAVING count(*) >= 4
