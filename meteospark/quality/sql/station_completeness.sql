-- Each listed or reporting station's readings against the number planned.
SELECT station_id, s.station_id IS NOT NULL AS listed, count(row_seq) AS readings,
       count(temperature_c + apparent_temperature_c + humidity + wind_speed_kmh + visibility_km + pressure_millibars)
         AS complete_readings,
       min(formatted_date) AS first_date, max(formatted_date) AS last_date,
       count(DISTINCT formatted_date) AS days_reported,
       CASE WHEN interval_minutes > 0 THEN readings / ((last_date - first_date + 1) * 1440 / interval_minutes) END
         AS coverage
FROM (SELECT station_id FROM observations UNION SELECT station_id FROM stations)
LEFT JOIN latest_observations USING (station_id) LEFT JOIN stations s USING (station_id)
GROUP BY 1, 2, interval_minutes
