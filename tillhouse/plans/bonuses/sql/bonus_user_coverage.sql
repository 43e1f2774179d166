SELECT coalesce(_id, order_user_id) AS user_id, count(id) AS accounts, min(id) AS first_account_id,
       CASE WHEN count(_id) = 0 THEN 'no_user' WHEN count(id) = 0 THEN 'no_account' WHEN count(id) = 1 THEN 'linked'
            ELSE 'several_accounts' END AS link_status
FROM (SELECT DISTINCT _id FROM user_docs) FULL JOIN bonus_users ON _id = order_user_id
WHERE user_id IS NOT NULL GROUP BY user_id
