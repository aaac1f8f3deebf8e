-- The dated observations after the standard fill.
SELECT * FROM filled_by_month
