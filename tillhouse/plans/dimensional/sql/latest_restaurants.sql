-- uses: dm_restaurants
SELECT * FROM dm_restaurants
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY active_from DESC, version DESC) = 1
