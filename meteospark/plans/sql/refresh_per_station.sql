-- Each station's lowest broken rule among 1 to 7, or else what is stored for it.
WITH failures AS (
  SELECT station_id, min(rule_no) AS failed_rule, arg_min(violations, rule_no) AS violations
  FROM station_violations WHERE violations > 0 AND rule_no < 8 GROUP BY station_id
), published AS (
  SELECT station_id, count(*) AS days, count(DISTINCT month) AS months, avg(avg_temperature_c) AS mean_temperature_c,
         count(*) FILTER (avg_temperature_c NOT BETWEEN lo AND hi) AS outliers
  FROM station_daily_weather ANTI JOIN failures USING (station_id)
  JOIN seasonal_ranges ON month = month(formatted_date) GROUP BY station_id
)
SELECT station_id, failed_rule, coalesce(violations, 0) AS violations, coalesce(days, 0) AS daily_rows,
       coalesce(months, 0) AS monthly_rows, coalesce(outliers, 0) AS outlier_days, mean_temperature_c
FROM (SELECT DISTINCT station_id FROM observations)
LEFT JOIN failures USING (station_id) LEFT JOIN published USING (station_id)
