-- The days of the stations that break no rule under the strict profile. Where all days pass, so do the months.
SELECT * EXCLUDE (in_season, sound) FROM strict_station_days
QUALIFY bool_and(sound AND in_season) OVER (PARTITION BY station_id)
