-- uses: staged_states, second_increment_start, menu_items, finished_orders, explode_payments
-- The facts that two refreshes store, with their orders.
-- Staged changes only move forward in time, so a key's latest version after a run is its last one.
WITH names AS (
    SELECT DISTINCT run, _id AS restaurant_id, coalesce(name, '') AS restaurant_name
    FROM staged_states AS staged
    JOIN restaurant_docs AS doc ON feed = 'restaurant_docs' AND _id = object_id AND doc.polled_ts = staged.polled_ts
),
items AS (
    SELECT run, coalesce(product_id, '') AS product,
           {'name': coalesce(product_name, ''), 'price': coalesce(product_price, 0)} AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY product ORDER BY item.update_ts, restaurant_id, position)
               AS opens
    FROM staged_states AS staged
    JOIN menu_items AS item ON feed = 'restaurant_docs' AND restaurant_id = object_id AND item.polled_ts = staged.polled_ts
    WHERE item.update_ts < TIMESTAMP '2099-12-31'
),
loaded_orders AS (
    SELECT staged.run, order_key, final_status, order_ts, state.restaurant_id, restaurant_name, user_id
    FROM staged_states AS staged
    JOIN finished_orders AS state ON feed = 'order_docs' AND order_key = object_id AND state.polled_ts = staged.polled_ts
    JOIN names ON names.restaurant_id = state.restaurant_id AND names.run <= staged.run
    WHERE order_ts IS NOT NULL
      AND EXISTS (FROM staged_states AS u WHERE u.feed = 'user_docs' AND u.object_id = user_id AND u.run <= staged.run)
    QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY staged.run, names.run DESC) = 1
),
lines AS (SELECT *, if(event_id < (FROM second_increment_start), 1, 2) AS line_run FROM explode_payments),
versioned AS (
    SELECT *, (SELECT count(*) FROM items WHERE opens AND product = product_id AND run <= line_run) AS version FROM lines
)
SELECT * FROM versioned JOIN loaded_orders USING (order_key) WHERE run <= line_run AND version > 0
QUALIFY row_number() OVER (PARTITION BY order_key, product_id, version ORDER BY event_id, position) = 1
