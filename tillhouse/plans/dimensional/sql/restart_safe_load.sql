-- uses: fct_product_sales
SELECT * FROM fct_product_sales
