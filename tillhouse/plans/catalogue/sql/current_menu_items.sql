-- uses: menu_items, current_restaurant_docs
SELECT item.* FROM menu_items AS item JOIN current_restaurant_docs AS doc ON _id = restaurant_id AND doc.polled_ts = item.polled_ts
