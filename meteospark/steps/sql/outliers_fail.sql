-- The stations whose strictly cleaned days break the seasonal rule and no other.
SELECT station_id, count(*) FILTER (NOT in_season) AS outlier_days
FROM strict_station_days GROUP BY station_id HAVING bool_and(sound) AND outlier_days > 0
