-- The monthly summary with its number of days, unless a rule stops the run.
SELECT *, (SELECT count(*) FROM daily_weather WHERE month(formatted_date) = m.month) AS stored_days
FROM monthly_weather m WHERE NOT EXISTS (SELECT 1 FROM validation_report WHERE stops_run)
