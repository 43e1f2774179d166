-- uses: saved_cursors
SELECT * FROM outbox WHERE id > (SELECT cursor_id FROM saved_cursors WHERE workflow_key = 'outbox')
