-- uses: bonus_ledger
SELECT bonus_user_id, count(*) AS entries, sum(delta)::DECIMAL(29, 5) AS balance, max(event_ts) AS last_event_ts
FROM bonus_ledger GROUP BY bonus_user_id
