-- The days under the strict profile, each with the outcome of the run, in which all eight rules are fatal.
WITH cleaned AS (
  SELECT DISTINCT station_id, formatted_date, month, precip_type, note, COLUMNS('^(.*_c|humidity|.*_kmh?|.*_millibars)$')
  FROM filled_overall WHERE dated
), means AS (
  SELECT month, formatted_date, avg(COLUMNS('^(.*_c|humidity|.*_kmh?|.*_millibars)$')) AS 'avg_\0'
  FROM cleaned GROUP BY GROUPING SETS ((month, formatted_date), (month))
), judged AS (
  SELECT means.*, formatted_date IS NOT NULL AS is_day, list_count([*COLUMNS('avg_')]) AS present,
         (avg_temperature_c BETWEEN lo AND hi) IS NOT TRUE AS is_outlier,
         CASE WHEN is_day AND present < 6 THEN 1
              WHEN list_count([avg_temperature_c, avg_humidity, avg_visibility_km, avg_pressure_millibars]) < 4 THEN 2
              WHEN avg_temperature_c NOT BETWEEN -50 AND 50 THEN if(is_day, 3, 4)
              WHEN avg_humidity NOT BETWEEN 0 AND 1 THEN if(is_day, 5, 6)
              WHEN is_day AND avg_wind_speed_kmh < 0 THEN 7
              WHEN is_day AND is_outlier THEN 8 END AS broken
  FROM means JOIN seasonal_ranges USING (month)
)
SELECT formatted_date, COLUMNS('avg_'), wind_strength, is_outlier,
       (SELECT min(broken) FROM judged) AS failed_rule, (SELECT count(broken) = 0 FROM judged) AS loaded
FROM judged LEFT JOIN wind_classes
  ON avg_wind_speed_kmh * 1000 / 3600 > above AND avg_wind_speed_kmh * 1000 / 3600 <= up_to
WHERE is_day
