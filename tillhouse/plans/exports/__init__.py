"""Validation, normalization and comparison of JSON Lines exports from the document database."""
