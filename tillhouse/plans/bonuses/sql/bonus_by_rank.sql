-- uses: first_lines, event_payloads
WITH awards AS (
    SELECT bonus_user_id, event_ts, arg_max(try_cast(payload ->> '$.rank_id' AS BIGINT), id) AS rank_id
    FROM event_payloads
    WHERE event_type = 'rank_change' AND event_ts IS NOT NULL AND bonus_user_id IS NOT NULL
      AND json_type(payload, '$.rank_id') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
),
months AS (
    SELECT date_trunc('month', line.event_ts)::DATE AS month, rank_id, count(*) AS line_count,
           count(DISTINCT line.bonus_user_id) AS accounts, sum(total_sum - bonus_payment)::DECIMAL(29, 5) AS paid_sum,
           sum(bonus_grant)::DECIMAL(29, 5) AS granted_sum
    FROM first_lines AS line
    ASOF LEFT JOIN awards ON awards.bonus_user_id = line.bonus_user_id AND line.event_ts >= awards.event_ts
    GROUP BY ALL
)
SELECT month, rank_id, name AS rank_name, line_count, accounts, paid_sum, granted_sum,
       round(paid_sum * bonus_percent * 0.01, 5)::DECIMAL(29, 5) AS due_sum
FROM months LEFT JOIN bonus_ranks ON id = rank_id
