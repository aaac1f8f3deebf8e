-- Degrees below and above 18, summed per station and calendar month and over the year so far.
SELECT *, sum(heating_degree_days) OVER y AS heating_to_date, sum(cooling_degree_days) OVER y AS cooling_to_date
FROM (SELECT station_id, year(formatted_date)::INTEGER AS year, month(formatted_date)::INTEGER AS month,
             count(*) AS day_count, sum(greatest(18 - avg_temperature_c, 0)) AS heating_degree_days,
             sum(greatest(avg_temperature_c - 18, 0)) AS cooling_degree_days
      FROM station_daily_weather WHERE avg_temperature_c BETWEEN -50 AND 50 GROUP BY ALL)
WINDOW y AS (PARTITION BY station_id, year ORDER BY month)
