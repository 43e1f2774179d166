SELECT DISTINCT restaurant_id, polled_ts, update_ts, (place - 1)::INT AS position, item._id AS product_id,
       item.name AS product_name, item.price AS product_price, item.category
FROM (SELECT _id AS restaurant_id, polled_ts, update_ts, unnest(menu) AS item, generate_subscripts(menu, 1) AS place
      FROM restaurant_docs)
WHERE item IS NOT NULL
