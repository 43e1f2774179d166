-- uses: payment_items
SELECT * EXCLUDE (readable) FROM payment_items WHERE readable
