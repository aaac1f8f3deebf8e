-- The instant and offset of each readable timestamp.
SELECT row_seq, ts_text, instant, offset_minutes FROM typed_observations WHERE dated
