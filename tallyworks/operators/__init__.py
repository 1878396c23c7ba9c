"""General DataFrame algorithms for skewed data, where one key may hold a third of the rows."""
