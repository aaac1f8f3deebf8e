-- The newest limits entered for each zone and month of year.
-- NaN is recognised as text, because DuckDB answers isnan from Parquet statistics, which omit NaN.
SELECT climate_zone, month_of_year AS month,
       if(lo_c::VARCHAR LIKE '%nan', NULL, lo_c) AS zone_lo, if(hi_c::VARCHAR LIKE '%nan', NULL, hi_c) AS zone_hi
FROM zone_bounds
QUALIFY row_number() OVER (PARTITION BY climate_zone, month_of_year ORDER BY bound_id DESC) = 1
