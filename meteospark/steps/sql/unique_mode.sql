-- Each station's one commonest precipitation type per month of year.
SELECT station_id, month, if(count(*) = 1, min(precip_type), NULL) AS mode_precip_type
FROM (SELECT station_id, month, precip_type FROM typed_observations WHERE dated GROUP BY 1, 2, 3
      QUALIFY rank() OVER (PARTITION BY station_id, month ORDER BY count(precip_type) DESC) = 1)
GROUP BY ALL
