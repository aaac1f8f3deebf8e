-- The stations whose coordinates are on the globe.
-- NaN is recognised as text, because DuckDB answers range tests from Parquet statistics, which omit NaN.
SELECT * FROM stations
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude + longitude)::VARCHAR NOT LIKE '%nan'
