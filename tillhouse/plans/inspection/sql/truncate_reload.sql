-- uses: current_orders
SELECT order_key, final_status, update_ts FROM current_orders WHERE final_status IN ('OPEN', 'COOKING', 'DELIVERING')
