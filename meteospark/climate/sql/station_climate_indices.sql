-- Yearly counts and records of the daily extremes of all plausible temperatures, converted where in Fahrenheit.
WITH converted AS (
  SELECT station_id, year, formatted_date, is_fahrenheit,
         if(is_fahrenheit, (temperature_c - 32) * 5 / 9, temperature_c) AS t
  FROM latest_observations JOIN days_with_unit USING (station_id, formatted_date) WHERE temperature_c != 85
), extremes AS (
  SELECT station_id, year, formatted_date, is_fahrenheit, count(*) AS readings, min(t) AS low, max(t) AS high
  FROM converted WHERE t BETWEEN -50 AND 50 GROUP BY ALL
)
SELECT station_id, year, count(*) AS day_count,
       count(*) FILTER (readings < 4) AS thin_days, count(*) FILTER (is_fahrenheit) AS converted_days,
       count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high < 0) AS ice_days,
       count(*) FILTER (high > 25) AS summer_days, count(*) FILTER (low > 20) AS tropical_nights,
       avg(high - low) AS mean_daily_range_c, min(low) AS lowest_c, max(high) AS highest_c
FROM extremes GROUP BY ALL
