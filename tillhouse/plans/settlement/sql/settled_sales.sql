-- uses: fct_product_sales, dm_orders
SELECT * FROM fct_product_sales JOIN dm_orders USING (order_key) WHERE order_status = 'CLOSED'
