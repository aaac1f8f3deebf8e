-- Each station's violations of the wind rule.
SELECT * FROM station_violations WHERE rule_no = 7
