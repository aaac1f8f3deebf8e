-- Per station, how repeated, late and out of order its messages are.
WITH messages AS (
  SELECT station_id, message_id, epoch_us(received_at) AS receipt, instant, count(*) AS deliveries,
         (receipt - epoch_us(instant)) / 1e6 AS delay
  FROM typed_live_readings GROUP BY station_id, message_id, receipt, instant
), compared AS (
  SELECT *, max(instant) OVER (
    PARTITION BY station_id ORDER BY receipt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM messages
)
SELECT station_id, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) - count(instant) AS undated, count(*) FILTER (delay > 3600) AS late_messages,
       count(*) FILTER (instant < newest) AS out_of_order, median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM compared GROUP BY station_id
