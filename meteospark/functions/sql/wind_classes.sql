-- Wind strength classes: above one edge and up to the next, in m/s.
SELECT wind_strength, lag(up_to, 1, 0) OVER (ORDER BY up_to) AS above, up_to
FROM (VALUES ('Calm', 1.5::DOUBLE), ('Light Air', 3.3), ('Light Breeze', 5.4), ('Gentle Breeze', 7.9),
             ('Moderate Breeze', 10.7), ('Fresh Breeze', 13.8), ('Strong Breeze', 17.1), ('Near Gale', 20.7),
             ('Gale', 24.4), ('Strong Gale', 28.4), ('Storm', 32.6), ('Violent Storm', 'Infinity'::DOUBLE)
     ) classes(wind_strength, up_to)
