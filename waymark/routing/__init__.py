"""Route searches over the road graph, and reports on the routes they find."""
