-- The station days more than eight degrees from the median of their nearest stations.
SELECT own.station_id, own.formatted_date, own.avg_temperature_c,
       count(other.avg_temperature_c)::INTEGER AS neighbours, median(other.avg_temperature_c) AS neighbour_median_c
FROM station_daily_weather own JOIN nearest_stations USING (station_id)
JOIN station_daily_weather other ON other.station_id = neighbour_id AND other.formatted_date = own.formatted_date
GROUP BY ALL HAVING neighbours >= 2 AND round(abs(own.avg_temperature_c - neighbour_median_c), 6) > 8
