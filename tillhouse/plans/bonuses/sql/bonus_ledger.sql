-- uses: first_lines, event_payloads
WITH entries AS (
    SELECT event_id, bonus_user_id, event_ts, sum(bonus_grant - bonus_payment)::DECIMAL(29, 5) AS delta
    FROM first_lines GROUP BY ALL
    UNION ALL
    SELECT id, bonus_user_id, event_ts, try_cast(coalesce(payload ->> '$.amount', '0') AS DECIMAL(19, 5))
    FROM event_payloads WHERE event_type = 'bonus_adjustment' AND event_ts IS NOT NULL
)
SELECT *, (sum(delta) OVER (PARTITION BY bonus_user_id ORDER BY event_ts, event_id))::DECIMAL(29, 5) AS balance
FROM entries WHERE bonus_user_id IS NOT NULL AND delta IS NOT NULL
