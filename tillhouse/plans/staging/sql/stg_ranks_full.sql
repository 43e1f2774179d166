-- uses: judged_ranks
WITH loaded AS (SELECT * EXCLUDE (bad) FROM judged_ranks WHERE NOT EXISTS (FROM judged_ranks WHERE bad))
SELECT * FROM loaded
UNION ALL SELECT * FROM staged_ranks WHERE id NOT IN (SELECT id FROM loaded)
