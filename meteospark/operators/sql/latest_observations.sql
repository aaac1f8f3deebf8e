-- One observation per station and instant: the one loaded last.
SELECT * FROM typed_observations WHERE dated
QUALIFY row_number() OVER (PARTITION BY station_id, instant ORDER BY row_seq DESC) = 1
