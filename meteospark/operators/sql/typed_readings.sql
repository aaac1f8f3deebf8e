-- A table of raw readings with missing values as null, and the parts of its readable timestamps.
WITH missing AS (
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                 '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
), nulled AS (
  SELECT * REPLACE (
    CASE WHEN ts_text NOT IN (SELECT token FROM missing) THEN ts_text END AS ts_text,
    CASE WHEN precip_type NOT IN (SELECT token FROM missing) THEN precip_type END AS precip_type,
    CASE WHEN note NOT IN (SELECT token FROM missing) THEN note END AS note,
    if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
    if(isnan(apparent_temperature_c), NULL, apparent_temperature_c) AS apparent_temperature_c,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_speed_kmh), NULL, wind_speed_kmh) AS wind_speed_kmh,
    if(isnan(visibility_km), NULL, visibility_km) AS visibility_km,
    if(isnan(pressure_millibars), NULL, pressure_millibars) AS pressure_millibars)
  FROM $table
), split AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\.\d{3} [+-]\d\d[0-5]\d')
           THEN {clock: ts_text[1:23], sign: ts_text[25], hours: ts_text[26:27]}
         WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d')
           THEN {clock: ts_text[1:19], sign: ts_text[20], hours: ts_text[21:22]} END AS part
  FROM nulled
), checked AS (
  SELECT * EXCLUDE (part),
    if(part.sign = '-', -1, 1) * (part.hours::INTEGER * 60 + try_cast(ts_text[-2:] AS INTEGER)) AS east,
    CASE WHEN ts_text[1:4] > '0000' AND ts_text[12:13] < '24' AND abs(east) <= 18 * 60
         THEN try_cast(part.clock AS TIMESTAMP) END AS local_time
  FROM split
)
SELECT * EXCLUDE (east),
  local_time IS NOT NULL AS dated,
  local_time::DATE AS formatted_date,
  year(local_time)::INTEGER AS year,
  month(local_time)::INTEGER AS month,
  CASE WHEN dated THEN east END AS offset_minutes,
  local_time - to_minutes(east) AS instant
FROM checked
