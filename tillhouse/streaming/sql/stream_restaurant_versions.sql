-- uses: dm_restaurants
SELECT * FROM dm_restaurants
