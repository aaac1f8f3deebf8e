-- The split of each station's differences from its zone that leaves the least squared deviation.
WITH differences AS (
  SELECT station_id, formatted_date, avg_temperature_c - avg(avg_temperature_c) OVER (
           PARTITION BY climate_zone, formatted_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS d
  FROM station_daily_weather JOIN stations USING (station_id)
  WHERE avg_temperature_c BETWEEN -50 AND 50 AND climate_zone IS NOT NULL
), splits AS (
  SELECT station_id, formatted_date AS shift_date, count(*) OVER earlier AS days_before,
         count(*) OVER later AS days_after, avg(d) OVER later - avg(d) OVER earlier AS shift_c,
         var_pop(d) OVER earlier * days_before + var_pop(d) OVER later * days_after AS deviation
  FROM differences WHERE d IS NOT NULL
  WINDOW earlier AS (PARTITION BY station_id ORDER BY formatted_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY station_id ORDER BY formatted_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (deviation) FROM splits WHERE days_before >= 30 AND days_after >= 30
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(deviation, 9), shift_date) = 1
