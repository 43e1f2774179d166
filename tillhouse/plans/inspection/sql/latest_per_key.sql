-- uses: latest_restaurants
SELECT * FROM latest_restaurants
