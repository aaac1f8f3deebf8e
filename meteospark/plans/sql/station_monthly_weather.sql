-- Each station's means by month of year over its cleaned rows, and its one commonest precipitation.
WITH leaders AS (
  SELECT station_id, month, precip_type FROM clean_observations WHERE precip_type IS NOT NULL
  GROUP BY station_id, month, precip_type
  QUALIFY rank() OVER (PARTITION BY station_id, month ORDER BY count(*) DESC) = 1
)
SELECT station_id, month, avg(COLUMNS('^(.*temperature_c|humidity|visibility_km|pressure_millibars)$')) AS 'avg_\0',
       (SELECT if(count(*) = 1, min(precip_type), NULL) FROM leaders
        WHERE station_id = c.station_id AND month = c.month) AS mode_precip_type
FROM clean_observations c GROUP BY station_id, month
