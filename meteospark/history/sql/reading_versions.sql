-- The observed version and all corrections of each corrected reading, each valid until the next.
WITH issued AS (
  SELECT DISTINCT * FROM typed_corrections WHERE dated
), versions AS (
  SELECT station_id, instant,
         row_number() OVER (PARTITION BY station_id, instant ORDER BY issued_at, correction_id) AS version,
         correction_id, make_timestamp(epoch_us(issued_at)) AS valid_from, withdrawn, temperature_c
  FROM issued
  UNION ALL
  SELECT station_id, instant, 0, NULL, NULL, false, temperature_c
  FROM latest_observations SEMI JOIN issued USING (station_id, instant)
)
SELECT station_id, instant, version::INTEGER AS version, correction_id, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id, instant ORDER BY version) AS valid_to,
       withdrawn, if(withdrawn, NULL, temperature_c) AS temperature_c
FROM versions
