-- Temperature, humidity and wind of every observation, filled with the mean of the whole table.
SELECT row_seq, station_id, temperature_c, humidity, wind_speed_kmh, filled_values FROM filled_overall
