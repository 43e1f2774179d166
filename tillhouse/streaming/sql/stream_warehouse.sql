-- uses: settlement_report
-- A restaurant's name is the one it had when an order was loaded, which depends on how the streams are cut.
SELECT * EXCLUDE (restaurant_name) FROM settlement_report
