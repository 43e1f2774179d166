"""Customers: their logins, profile history, duplicate accounts and retention."""
