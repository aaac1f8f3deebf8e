-- The error of estimating each value by the mean of the others at its station, in its month or overall.
WITH misses AS (
  SELECT measure, if(count(value) OVER m > 1, (sum(value) OVER m - value) / (count(value) OVER m - 1) - value, NULL)
           AS station_month,
         if(count(value) OVER m > 1, (sum(value) OVER s - value) / (count(value) OVER s - 1) - value, NULL)
           AS station_overall
  FROM observed_values WHERE dated
  WINDOW m AS (PARTITION BY measure, station_id, month), s AS (PARTITION BY measure, station_id)
), scored AS (
  SELECT unnest(['temperature_c', 'humidity', 'wind_speed_kmh', 'visibility_km', 'pressure_millibars']) AS measure
)
SELECT measure, method, count(miss) AS scored_values, avg(abs(miss)) AS mean_abs_error,
       sqrt(avg(miss * miss)) AS rms_error
FROM (SELECT * FROM scored LEFT JOIN misses USING (measure))
UNPIVOT INCLUDE NULLS (miss FOR method IN (station_month, station_overall))
GROUP BY ALL
