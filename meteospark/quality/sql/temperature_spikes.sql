-- Readings more than ten degrees above or below both neighbours, which are at most twelve hours away.
SELECT row_seq, station_id, instant, temperature_c,
       lag(temperature_c) OVER w AS previous_c, lead(temperature_c) OVER w AS next_c
FROM latest_observations WHERE temperature_c IS NOT NULL
WINDOW w AS (PARTITION BY station_id ORDER BY instant)
QUALIFY lag(instant) OVER w >= instant - INTERVAL 12 HOUR AND lead(instant) OVER w <= instant + INTERVAL 12 HOUR
    AND (temperature_c - previous_c > 10 AND temperature_c - next_c > 10
         OR previous_c - temperature_c > 10 AND next_c - temperature_c > 10)
