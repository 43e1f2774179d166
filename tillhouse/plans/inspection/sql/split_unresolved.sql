-- uses: dm_restaurants
SELECT _id AS restaurant_id, polled_ts, max(version) AS restaurant_version,
       if(max(version) IS NULL, 'restaurant', NULL) AS reason
FROM restaurant_docs LEFT JOIN dm_restaurants ON restaurant_id = _id AND active_from <= update_ts AND update_ts < active_to
WHERE update_ts > TIMESTAMP '2022-01-01' GROUP BY _id, polled_ts
