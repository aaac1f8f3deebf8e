-- The local month of each readable timestamp.
SELECT row_seq, ts_text, month FROM typed_observations WHERE dated
