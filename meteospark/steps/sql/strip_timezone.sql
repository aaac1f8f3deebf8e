-- The wall clock of each readable timestamp.
SELECT row_seq, ts_text, local_time FROM typed_observations WHERE dated
