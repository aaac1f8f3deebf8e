-- Each month of year's means over the distinct filled rows of all stations, and its one commonest precipitation.
WITH cleaned AS (
  SELECT DISTINCT * EXCLUDE (row_seq) FROM filled_by_month
), leaders AS (
  SELECT month, precip_type FROM cleaned WHERE precip_type IS NOT NULL GROUP BY month, precip_type
  QUALIFY rank() OVER (PARTITION BY month ORDER BY count(*) DESC) = 1
)
SELECT month, avg(COLUMNS('^(.*temperature_c|humidity|visibility_km|pressure_millibars)$')) AS 'avg_\0',
       (SELECT if(count(*) = 1, min(precip_type), NULL) FROM leaders WHERE month = c.month) AS mode_precip_type
FROM cleaned c GROUP BY month
