-- uses: saved_cursors
SELECT *, max(id) OVER () AS next_cursor
FROM (SELECT * FROM outbox
      WHERE event_type = 'bonus_transaction' AND id > (SELECT cursor_id FROM saved_cursors WHERE workflow_key = 'product_sales')
      ORDER BY id LIMIT 10000)
