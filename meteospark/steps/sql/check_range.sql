-- Each station's violations of the range rules.
SELECT * FROM station_violations WHERE rule_no BETWEEN 3 AND 6
