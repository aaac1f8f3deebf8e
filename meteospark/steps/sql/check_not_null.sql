-- Each station's violations of the completeness rules.
SELECT * FROM station_violations WHERE rule_no IN (1, 2)
