"""Dashboard tables and reports built on the sales star schema."""
