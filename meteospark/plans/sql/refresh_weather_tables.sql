-- Both summaries, unless a rule stops the run.
SELECT * FROM summary_rows WHERE NOT EXISTS (SELECT 1 FROM validation_report WHERE stops_run)
