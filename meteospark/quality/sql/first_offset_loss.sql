-- Per station and month of year, the rows with and without the station's first UTC offset.
WITH marked AS (
  SELECT *, first_value(offset_minutes) OVER (PARTITION BY station_id ORDER BY row_seq) AS first_offset_minutes,
         offset_minutes = first_offset_minutes AS kept
  FROM typed_observations WHERE dated
)
SELECT station_id, month, first_offset_minutes, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS lost_rows, avg(temperature_c) FILTER (kept) AS avg_temperature_kept,
       avg(temperature_c) AS avg_temperature_all
FROM marked GROUP BY ALL
