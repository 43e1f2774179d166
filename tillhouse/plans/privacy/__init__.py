"""Erase users' personal data on request."""
