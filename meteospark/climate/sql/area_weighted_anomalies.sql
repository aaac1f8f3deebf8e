-- Each date's anomaly with every box weighted by its area, and with every station weighing the same.
SELECT formatted_date, count(*) AS boxes, sum(g.stations)::BIGINT AS stations,
       weighted_avg(anomaly_c, cos(radians(box_latitude))) AS area_anomaly_c,
       weighted_avg(anomaly_c, g.stations) AS station_anomaly_c
FROM grid_box_anomalies g GROUP BY formatted_date
