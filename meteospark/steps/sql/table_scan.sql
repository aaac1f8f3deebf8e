-- The monthly summary, unless a rule stops the run.
SELECT * FROM monthly_weather WHERE NOT EXISTS (SELECT 1 FROM validation_report WHERE stops_run)
