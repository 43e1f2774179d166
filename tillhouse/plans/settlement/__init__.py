"""The settlement mart of daily amounts owed to each restaurant, and the finance reports derived from it."""
