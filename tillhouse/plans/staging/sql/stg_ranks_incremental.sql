-- uses: judged_ranks, saved_cursors
WITH loaded AS (
    SELECT * EXCLUDE (bad) FROM judged_ranks
    WHERE id > (SELECT cursor_id FROM saved_cursors WHERE workflow_key = 'bonus_ranks')
    QUALIFY NOT bool_or(bad) OVER (ORDER BY id)
)
SELECT * FROM loaded
UNION ALL SELECT * FROM staged_ranks WHERE id NOT IN (SELECT id FROM loaded)
