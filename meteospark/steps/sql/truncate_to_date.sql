-- The local date of each readable timestamp.
SELECT row_seq, ts_text, formatted_date FROM typed_observations WHERE dated
