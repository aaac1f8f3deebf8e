-- The parts of each observation's timestamp, or why it has none.
SELECT row_seq, CASE WHEN dated THEN 'ok' WHEN ts_text IS NULL THEN 'missing' ELSE 'unreadable' END AS status,
       local_time, formatted_date AS local_date, month, offset_minutes, instant
FROM typed_observations
