"""Cursor-based incremental extraction: pagination, backlog processing and missed change detection."""
