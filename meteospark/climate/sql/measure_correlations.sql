-- Per station, the Pearson correlation of each pair of measures over the readings that have both.
WITH cells AS (SELECT * FROM observed_values SEMI JOIN latest_observations USING (row_seq))
SELECT a.station_id, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS pairs,
       if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
FROM cells a JOIN cells b ON a.row_seq = b.row_seq AND a.measure < b.measure GROUP BY ALL
