-- Per station, the resent rows, the equal rows within a date and the instants with rival contents.
WITH contents AS (
  SELECT station_id, formatted_date, instant,
         (precip_type, temperature_c, apparent_temperature_c, humidity, wind_speed_kmh, visibility_km,
          pressure_millibars, note) AS content
  FROM typed_observations WHERE dated
), rivalled AS (
  SELECT *, count(DISTINCT content) OVER (PARTITION BY station_id, instant) > 1 AS has_rival FROM contents
)
SELECT station_id, count(*) AS dated_rows,
       count(*) - count(DISTINCT (formatted_date, instant, content)) AS exact_repeats,
       count(DISTINCT (formatted_date, instant, content)) - count(DISTINCT (formatted_date, content))
         AS same_day_repeats,
       count(DISTINCT instant) FILTER (has_rival) AS conflicting_instants
FROM rivalled GROUP BY station_id
