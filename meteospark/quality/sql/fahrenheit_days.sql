-- The station days that were probably reported in Fahrenheit.
SELECT station_id, formatted_date, avg_temperature_c, usual_c, converted_c FROM days_with_unit WHERE is_fahrenheit
