-- Each station's means by date over its cleaned rows, and the class of the mean wind.
WITH means AS (
  SELECT station_id, formatted_date, avg(COLUMNS('^(.*_c|humidity|.*_kmh?|.*_millibars)$')) AS 'avg_\0'
  FROM clean_observations GROUP BY station_id, formatted_date
)
SELECT means.*, wind_strength
FROM means LEFT JOIN wind_classes
  ON avg_wind_speed_kmh * 1000 / 3600 > above AND avg_wind_speed_kmh * 1000 / 3600 <= up_to
