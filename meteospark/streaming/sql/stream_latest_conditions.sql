-- Each station's last message, and the last present value of each measure.
SELECT station_id, max(instant) AS last_instant, arg_max(message_id, (instant, message_id)) AS last_message_id,
       arg_max(COLUMNS('^(.*_c|humidity|.*_kmh?|.*_millibars)$'), (instant, message_id)) AS '\0',
       max(instant) + INTERVAL 6 HOUR < max(max(instant)) OVER () AS silent
FROM dated_messages GROUP BY station_id
