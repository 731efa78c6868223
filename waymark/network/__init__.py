"""Network-wide graph analysis: connectivity, points of failure, centrality and regions."""
