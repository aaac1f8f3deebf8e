-- The last of each set of equal filled rows.
SELECT max(row_seq) AS row_seq, * EXCLUDE (row_seq) FROM filled_by_month GROUP BY ALL
