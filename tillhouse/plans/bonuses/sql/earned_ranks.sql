-- uses: settled_sales
WITH paid AS (
    SELECT id AS bonus_user_id, order_user_id, coalesce(sum(total_sum - bonus_payment), 0)::DECIMAL(29, 5) AS paid_sum
    FROM bonus_users LEFT JOIN settled_sales ON user_id = order_user_id GROUP BY ALL
)
SELECT paid.*, id AS rank_id, name AS rank_name,
       ((SELECT min(min_payment_threshold) FROM bonus_ranks WHERE min_payment_threshold > paid_sum) - paid_sum)::DECIMAL(29, 5)
           AS to_next_rank
FROM paid LEFT JOIN bonus_ranks ON min_payment_threshold <= paid_sum
QUALIFY row_number() OVER (PARTITION BY bonus_user_id ORDER BY min_payment_threshold DESC, id DESC) = 1
