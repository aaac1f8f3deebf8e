-- At least three consecutive dates that are all over five degrees above, or below, the normal.
WITH unusual AS (
  SELECT *, if(anomaly_c > 0, 'warm', 'cold') AS kind,
         formatted_date - row_number() OVER (PARTITION BY station_id, kind ORDER BY formatted_date)::INTEGER AS spell
  FROM daily_anomalies WHERE round(anomaly_c, 6) NOT BETWEEN -5 AND 5
)
SELECT station_id, min(formatted_date) AS start_date, max(formatted_date) AS end_date, kind,
       count(*)::INTEGER AS spell_days, if(kind = 'warm', max(anomaly_c), min(anomaly_c)) AS peak_anomaly_c
FROM unusual GROUP BY station_id, kind, spell HAVING count(*) >= 3
