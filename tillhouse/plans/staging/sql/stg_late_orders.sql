-- uses: staged_states, stream_stage_orders
SELECT object_id, update_ts, polled_ts FROM stream_stage_orders
EXCEPT SELECT object_id, update_ts, polled_ts FROM staged_states WHERE feed = 'order_docs'
