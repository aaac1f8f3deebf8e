-- Each date's means over the distinct filled rows of all stations, and the class of its mean wind.
WITH means AS (
  SELECT formatted_date, avg(COLUMNS(* EXCLUDE (station_id, formatted_date, month, precip_type, note))) AS 'avg_\0'
  FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM filled_by_month)
  GROUP BY formatted_date
)
SELECT means.*, wind_strength
FROM means LEFT JOIN wind_classes
  ON avg_wind_speed_kmh * 1000 / 3600 > above AND avg_wind_speed_kmh * 1000 / 3600 <= up_to
