-- All dates, and whether each is among the exported outliers.
SELECT *, formatted_date IN (SELECT formatted_date FROM seasonal_outlier_export) AS reported FROM daily_weather
