-- uses: menu_items
WITH states AS (
    SELECT *, row_number() OVER polls AS state, lead(polled_ts) OVER polls AS next_poll
    FROM (SELECT DISTINCT _id AS restaurant_id, polled_ts FROM restaurant_docs WHERE menu IS NOT NULL)
    WINDOW polls AS (PARTITION BY restaurant_id ORDER BY polled_ts)
),
listed AS (
    SELECT *, state - row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY state) AS run
    FROM states JOIN (SELECT DISTINCT restaurant_id, polled_ts, product_id FROM menu_items) USING (restaurant_id, polled_ts)
    WHERE product_id IS NOT NULL
)
SELECT restaurant_id, product_id, min(polled_ts) AS listed_from, arg_max_null(next_poll, state) AS listed_to, count(*) AS states
FROM listed GROUP BY restaurant_id, product_id, run
