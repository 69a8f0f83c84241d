"""Distance joins: exact and approximate nearest-neighbour joins, and radius joins."""
