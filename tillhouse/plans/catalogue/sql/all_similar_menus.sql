-- uses: current_menu_items
WITH dishes AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS size
    FROM (SELECT DISTINCT restaurant_id, lower(trim(product_name, ' ')) AS dish FROM current_menu_items WHERE dish <> '')
)
SELECT a.restaurant_id AS restaurant_a, b.restaurant_id AS restaurant_b, count(*)::INT AS shared_dishes,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM dishes AS a JOIN dishes AS b ON a.dish = b.dish AND a.restaurant_id < b.restaurant_id
GROUP BY a.restaurant_id, b.restaurant_id, a.size, b.size HAVING similarity >= 0.7
