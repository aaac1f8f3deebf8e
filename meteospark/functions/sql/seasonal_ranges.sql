-- The default limits of a day's mean temperature, January to December.
SELECT unnest(range(1, 13))::INTEGER AS month,
       unnest([-50, -50, -40, -30, -20, -5, -1, 0, -10, -20, -40, -50])::DOUBLE AS lo,
       unnest([20, 20, 25, 30, 35, 35, 40, 50, 50, 40, 30, 20])::DOUBLE AS hi
