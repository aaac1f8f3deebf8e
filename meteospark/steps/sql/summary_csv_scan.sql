-- Both network summaries, which staging leaves unchanged.
SELECT * FROM summary_rows
