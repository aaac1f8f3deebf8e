-- Consecutive instants of a station that are more than twice its interval apart.
SELECT station_id, lag(instant) OVER (PARTITION BY station_id ORDER BY instant) AS gap_start, instant AS gap_end,
       epoch(gap_end - gap_start) / 3600 AS gap_hours,
       if(s.interval_minutes > 0, s.interval_minutes, 720) AS interval_minutes
FROM latest_observations LEFT JOIN stations s USING (station_id)
QUALIFY epoch(gap_end - gap_start) > 120.0 * if(s.interval_minutes > 0, s.interval_minutes, 720)
