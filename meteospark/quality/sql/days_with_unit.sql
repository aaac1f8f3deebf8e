-- Each station day with a measured temperature, and whether it and enough others of its date look like Fahrenheit.
WITH measured AS (
  SELECT station_id, formatted_date, avg(temperature_c) AS avg_temperature_c,
         count(*) = 1 OR count(DISTINCT temperature_c) > 1 AS moves
  FROM latest_observations WHERE temperature_c NOT IN (85, -127) GROUP BY ALL
), compared AS (
  SELECT *, median(avg_temperature_c) OVER (PARTITION BY station_id, month(formatted_date)) AS usual_c,
         (avg_temperature_c - 32) / 1.8 AS converted_c,
         round(avg_temperature_c - usual_c, 6) AS departure, round(abs(converted_c - usual_c), 6) AS remainder,
         (moves AND departure > 15 AND remainder <= 10)::INTEGER AS suspect
  FROM measured
)
SELECT *, sum(suspect) OVER same_date >= 2 AND avg(suspect) OVER same_date >= 0.1
          AND moves AND departure > 10 AND remainder < departure AS is_fahrenheit
FROM compared WINDOW same_date AS (PARTITION BY formatted_date)
