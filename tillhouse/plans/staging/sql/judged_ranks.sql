SELECT *, NOT coalesce(name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0, false) AS bad
FROM bonus_ranks
