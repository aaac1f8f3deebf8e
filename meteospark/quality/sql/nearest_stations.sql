-- Each located station beside its five nearest others within 1000 km.
SELECT a.station_id, b.station_id AS neighbour_id,
       round(2 * 6371 * asin(least(1, sqrt(
         sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
         * sin(radians(b.longitude - a.longitude) / 2) ** 2))), 9) AS km
FROM located_stations a JOIN located_stations b ON a.station_id != b.station_id
WHERE km <= 1000
QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY km, b.station_id) <= 5
