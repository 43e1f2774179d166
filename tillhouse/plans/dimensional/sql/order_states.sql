SELECT _id AS order_key, polled_ts, update_ts, final_status, restaurant.id AS restaurant_id, "user".id AS user_id,
       date AS date_text, cost, order_items, statuses,
       CASE WHEN regexp_full_match(
                date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            THEN try_cast(regexp_extract(date, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) END AS order_ts
FROM order_docs
QUALIFY row_number() OVER (PARTITION BY _id, polled_ts) = 1
