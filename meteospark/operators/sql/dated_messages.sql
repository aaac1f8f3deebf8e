-- Each live message with a readable timestamp, once.
SELECT DISTINCT * FROM typed_live_readings WHERE dated
