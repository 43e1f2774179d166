-- uses: payment_items
SELECT * EXCLUDE (event_ts, order_key, bonus_user_id) FROM payment_items
