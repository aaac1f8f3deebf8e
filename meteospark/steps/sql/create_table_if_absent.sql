-- Both network summaries, each numbered in the order of its key.
SELECT table_name, period, row_number() OVER (PARTITION BY table_name ORDER BY period) AS id,
       * EXCLUDE (table_name, period)
FROM summary_rows
