-- Each day's anomaly, and its mean over the last 7 and 30 calendar dates.
SELECT d.*, avg(p.anomaly_c) FILTER (d.formatted_date - p.formatted_date < 7) AS anomaly_7d_c,
       avg(p.anomaly_c) AS anomaly_30d_c, count(*)::INTEGER AS days_in_30d
FROM daily_anomalies d JOIN daily_anomalies p
  ON p.station_id = d.station_id AND p.formatted_date BETWEEN d.formatted_date - 29 AND d.formatted_date
GROUP BY ALL
