-- Per station and month of year, the votes for precipitation types and the one winner, if any.
WITH tallies AS (
  SELECT station_id, month, precip_type, count(*) AS n, count(precip_type) AS cast_votes,
         rank() OVER (PARTITION BY station_id, month ORDER BY count(precip_type) DESC) AS place
  FROM dated_messages GROUP BY station_id, month, precip_type
)
SELECT station_id, month, sum(n)::BIGINT AS messages, sum(cast_votes)::BIGINT AS votes, max(cast_votes) AS top_votes,
       CASE WHEN count(*) FILTER (place = 1) = 1 THEN min(precip_type) FILTER (place = 1) END AS mode_precip_type
FROM tallies GROUP BY ALL
