"""Audits that reconcile the order and bonus systems with each other and with the warehouse."""
