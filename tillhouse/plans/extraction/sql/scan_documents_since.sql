-- uses: saved_cursors, current_orders
SELECT *, max(update_ts) OVER () AS next_cursor
FROM (SELECT order_key AS object_id, update_ts, final_status FROM current_orders
      WHERE update_ts > (SELECT cursor_ts FROM saved_cursors WHERE workflow_key = 'order_docs')
      QUALIFY rank() OVER (ORDER BY update_ts) <= 10000)
