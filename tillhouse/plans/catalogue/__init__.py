"""Menus and products: current listings, price lists and their history."""
