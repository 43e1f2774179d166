-- uses: dm_products
SELECT * FROM dm_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY active_from DESC, version DESC) = 1
