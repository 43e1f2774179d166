-- uses: staged_states, refreshed_facts, source_snapshot_diff
WITH users AS (
    SELECT _id AS user_id, login, name,
           _id IN (SELECT object_id FROM source_snapshot_diff WHERE collection_name = 'users' AND difference = 'only_feed')
               AS erased
    FROM staged_states AS staged
    JOIN user_docs AS doc ON feed = 'user_docs' AND _id = object_id AND doc.polled_ts = staged.polled_ts
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY run) = 1
),
own_orders AS (
    SELECT doc."user".id AS user_id, note
    FROM staged_states AS staged
    JOIN order_docs AS doc ON feed = 'order_docs' AND _id = object_id AND doc.polled_ts = staged.polled_ts
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY run DESC) = 1
),
counted AS (SELECT user_id, count(*) AS states, count(note) AS notes FROM own_orders GROUP BY user_id),
settled AS (SELECT user_id, sum(total_sum) AS total FROM refreshed_facts WHERE final_status = 'CLOSED' GROUP BY user_id)
SELECT user_id, if(erased, '', coalesce(login, '')) AS user_login, if(erased, '', coalesce(name, '')) AS user_name,
       erased, NOT erased AS staged, coalesce(states, 0) AS staged_orders,
       if(erased, 0, coalesce(notes, 0)) AS noted_orders, coalesce(total, 0)::DECIMAL(29, 5) AS settled_total
FROM users LEFT JOIN counted USING (user_id) LEFT JOIN settled USING (user_id)
