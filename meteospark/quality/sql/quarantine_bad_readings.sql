-- The observations that break a rule for raw readings, with all the rules they break.
SELECT row_seq, station_id, concat_ws(',',
         CASE WHEN ts_text IS NULL THEN 'missing_time' WHEN NOT dated THEN 'unreadable_time' END,
         CASE WHEN temperature_c NOT BETWEEN -50 AND 50 THEN 'temperature' END,
         CASE WHEN humidity NOT BETWEEN 0 AND 1 THEN 'humidity' END,
         CASE WHEN wind_speed_kmh < 0 THEN 'wind' END) AS reasons
FROM typed_observations WHERE reasons != ''
