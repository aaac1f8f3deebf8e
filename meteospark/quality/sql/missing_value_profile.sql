-- Per station and measure, the missing values and the spread of the others.
SELECT station_id, measure, count(*) AS total_rows, count(*) - count(value) AS missing_rows,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM observed_values GROUP BY ALL
