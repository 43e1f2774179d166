-- uses: ordered_batch
SELECT object_id, update_ts FROM ordered_batch
