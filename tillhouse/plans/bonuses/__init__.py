"""The bonus programme: account balances, ranks and their links to users."""
