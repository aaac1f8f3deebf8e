-- Each station's five hottest, coldest and windiest plausible days.
WITH entries AS (
  SELECT station_id, formatted_date, unnest(['hottest', 'coldest']) AS kind, avg_temperature_c AS mean_value
  FROM station_daily_weather WHERE avg_temperature_c BETWEEN -50 AND 50
  UNION ALL
  SELECT station_id, formatted_date, 'windiest', avg_wind_speed_kmh
  FROM station_daily_weather WHERE avg_wind_speed_kmh >= 0
)
SELECT station_id, kind,
       row_number() OVER (PARTITION BY station_id, kind
                          ORDER BY round(mean_value, 9) * if(kind = 'coldest', 1, -1), formatted_date)::INTEGER AS place,
       formatted_date, mean_value
FROM entries QUALIFY place <= 5
