"""The sales star schema: five dimensions and one fact table."""
