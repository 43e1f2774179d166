-- uses: polled_states, stg_bonus_events, dm_timestamps, fct_product_sales
WITH inputs AS (
    SELECT feed FROM polled_states WHERE update_ts > TIMESTAMP '2022-01-01'
    UNION ALL SELECT 'outbox' FROM stg_bonus_events WHERE event_type = 'bonus_transaction'
),
stored (table_name, source, rows_stored) AS (
    SELECT 'dm_users', 'user_docs', count(*) FROM dm_users
    UNION ALL SELECT 'dm_restaurants', 'restaurant_docs', count(*) FROM dm_restaurants
    UNION ALL SELECT 'dm_timestamps', 'order_docs', count(*) FROM dm_timestamps
    UNION ALL SELECT 'dm_products', 'restaurant_docs', count(*) FROM dm_products
    UNION ALL SELECT 'dm_orders', 'order_docs', count(*) FROM dm_orders
    UNION ALL SELECT 'fct_product_sales', 'outbox', count(*) FROM fct_product_sales
)
SELECT 1 AS run, table_name, (SELECT count(*) FROM inputs WHERE feed = source) AS rows_read, rows_stored FROM stored
UNION ALL SELECT 2, table_name, 0, rows_stored FROM stored
