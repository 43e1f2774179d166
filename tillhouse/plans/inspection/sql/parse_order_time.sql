-- uses: order_states
SELECT DISTINCT date_text, order_ts FROM order_states
