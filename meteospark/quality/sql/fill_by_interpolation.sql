-- Missing temperatures on the line between the nearest known ones, if those are within 24 hours of each other.
WITH known AS (SELECT * FROM latest_observations WHERE temperature_c IS NOT NULL)
SELECT r.station_id, r.instant, b.instant AS before_instant, a.instant AS after_instant,
       CASE WHEN a.instant <= b.instant + INTERVAL 24 HOUR
            THEN b.temperature_c + (a.temperature_c - b.temperature_c)
                 * epoch(r.instant - b.instant) / epoch(a.instant - b.instant) END AS temperature_c
FROM latest_observations r
ASOF LEFT JOIN known b ON b.station_id = r.station_id AND b.instant < r.instant
ASOF LEFT JOIN known a ON a.station_id = r.station_id AND a.instant > r.instant
WHERE r.temperature_c IS NULL
