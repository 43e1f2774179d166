"""Models trained on orders and menus, for planning payouts and campaigns."""
