-- uses: order_states
SELECT * FROM order_states
WHERE update_ts > TIMESTAMP '2022-01-01' AND final_status IN ('CLOSED', 'CANCELLED') AND date_text <> ''
