"""Analytics on the current state of orders in the source system: milestones, revenue, baskets and sketches."""
