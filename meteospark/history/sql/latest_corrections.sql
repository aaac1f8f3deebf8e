-- One correction per station and instant: the one issued last.
SELECT * FROM typed_corrections WHERE dated
QUALIFY row_number() OVER (PARTITION BY station_id, instant ORDER BY issued_at DESC, correction_id DESC) = 1
