"""An incremental restaurant-order warehouse on PySpark: a staging layer, a sales star schema and a settlement mart."""
