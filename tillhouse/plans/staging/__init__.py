"""Staging layer: raw copies of the sources, loaded incrementally from saved cursors."""
