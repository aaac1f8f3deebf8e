-- The observations that have any timestamp text.
SELECT * EXCLUDE (local_time, dated, formatted_date, year, month, offset_minutes, instant)
FROM typed_observations WHERE ts_text IS NOT NULL
