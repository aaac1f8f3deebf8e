-- Per station and month of year, the number and share of days in each wind class.
SELECT *, day_count / sum(day_count) OVER (PARTITION BY station_id, month) AS share
FROM (SELECT station_id, month(formatted_date)::INTEGER AS month,
             coalesce(wind_strength, 'Unclassified') AS wind_strength, count(*) AS day_count
      FROM station_daily_weather GROUP BY ALL)
