"""Readers for the order and bonus systems, and feeds that supply batches to incremental loads."""
