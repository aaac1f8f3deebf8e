-- The station days that differ between the observations and a full recomputation with the corrections.
WITH corrected AS (
  SELECT * FROM typed_observations ANTI JOIN latest_corrections USING (station_id, instant) WHERE dated
  UNION ALL BY NAME
  SELECT * FROM latest_corrections WHERE NOT withdrawn
), cleaned AS (
  SELECT DISTINCT station_id, formatted_date, precip_type, note,
         coalesce(temperature_c, avg(temperature_c) OVER m) AS t, apparent_temperature_c AS a,
         coalesce(humidity, avg(humidity) OVER m) AS h, coalesce(wind_speed_kmh, avg(wind_speed_kmh) OVER m) AS w,
         coalesce(visibility_km, avg(visibility_km) OVER m) AS v,
         coalesce(pressure_millibars, avg(pressure_millibars) OVER m) AS p
  FROM corrected WINDOW m AS (PARTITION BY station_id, month)
), new_days AS (
  SELECT * FROM (
    SELECT station_id, formatted_date, [avg(t), avg(a), avg(h), avg(w), avg(v), avg(p)] AS means
    FROM cleaned GROUP BY ALL
  ) LEFT JOIN wind_classes ON means[4] * 1000 / 3600 > above AND means[4] * 1000 / 3600 <= up_to
), old_days AS (
  SELECT station_id, formatted_date, [*COLUMNS('avg_')] AS means, wind_strength FROM station_daily_weather
)
SELECT station_id, formatted_date,
       CASE WHEN o.means IS NULL THEN 'inserted' WHEN n.means IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       o.means[1] AS old_temperature_c, n.means[1] AS new_temperature_c,
       o.wind_strength AS old_wind_strength, n.wind_strength AS new_wind_strength
FROM old_days o FULL JOIN new_days n USING (station_id, formatted_date)
WHERE change_type != 'updated' OR list_bool_or(
  [coalesce(abs(o.means[i] - n.means[i]) > 1e-6, o.means[i] IS DISTINCT FROM n.means[i]) FOR i IN range(1, 7)])
