WITH opening AS (
    SELECT _id AS restaurant_id, coalesce(name, '') AS restaurant_name, update_ts, polled_ts
    FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'
    QUALIFY restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER (PARTITION BY _id ORDER BY polled_ts)
)
SELECT restaurant_id, (row_number() OVER arrival)::INT AS version, restaurant_name, update_ts AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER arrival AS active_to
FROM opening
WINDOW arrival AS (PARTITION BY restaurant_id ORDER BY polled_ts)
