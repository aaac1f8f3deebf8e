-- The uncleaned monthly means with the one commonest precipitation type.
SELECT * FROM monthly_averages LEFT JOIN (
  SELECT month, min(precip_type) AS mode_precip_type
  FROM (SELECT month, precip_type FROM typed_observations GROUP BY 1, 2
        QUALIFY rank() OVER (PARTITION BY month ORDER BY count(precip_type) DESC) = 1)
  GROUP BY month HAVING count(*) = 1
) USING (month)
