-- uses: dm_restaurants, dm_products
WITH versions AS (
    SELECT 'restaurant' AS dimension, restaurant_id AS business_key, version, active_from, active_to FROM dm_restaurants
    UNION ALL SELECT 'product', product_id, version, active_from, active_to FROM dm_products
)
SELECT dimension, business_key, version,
       CASE WHEN active_from > active_to THEN 'inverted' WHEN active_from = active_to THEN 'empty'
            WHEN EXISTS (FROM versions AS other
                         WHERE other.dimension = own.dimension AND other.business_key = own.business_key
                           AND other.version <> own.version
                           AND greatest(other.active_from, own.active_from) < least(other.active_to, own.active_to))
            THEN 'overlap' END AS fault,
       active_from, active_to
FROM versions AS own WHERE fault IS NOT NULL
