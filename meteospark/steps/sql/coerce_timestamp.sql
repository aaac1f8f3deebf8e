-- Local times, kept only where the offset is that of the first dated row.
SELECT row_seq, if(offset_minutes = arg_min(offset_minutes, row_seq) OVER (), local_time, NULL) AS local_time
FROM typed_observations
