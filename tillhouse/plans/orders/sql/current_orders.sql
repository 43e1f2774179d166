-- uses: order_states
SELECT * FROM order_states QUALIFY polled_ts = max(polled_ts) OVER (PARTITION BY order_key)
