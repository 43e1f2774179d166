-- uses: scan_after_id
SELECT *, max(id) OVER () AS next_cursor FROM (SELECT * FROM scan_after_id ORDER BY id LIMIT 10000)
