-- Temperatures held until the next reading, twelve hours at most, and averaged over each UTC date.
WITH spans AS (
  SELECT station_id, temperature_c, instant AS since,
         least(lead(instant) OVER (PARTITION BY station_id ORDER BY instant), instant + INTERVAL 12 HOUR) AS till
  FROM latest_observations WHERE temperature_c IS NOT NULL
), pieces AS (
  SELECT *, epoch(least(till, utc_date + 1) - greatest(since, utc_date)) AS seconds
  FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS utc_date FROM spans)
)
SELECT station_id, utc_date, sum(seconds) / 3600 AS covered_hours,
       sum(seconds * temperature_c) / sum(seconds) AS weighted_temperature_c
FROM pieces WHERE seconds > 0 GROUP BY ALL
