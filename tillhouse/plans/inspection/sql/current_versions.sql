-- uses: dm_products
SELECT product_id, version, product_name, product_price, active_from FROM dm_products
QUALIFY version = max(version) OVER (PARTITION BY product_id)
