"""Co-star graph analytics: connected components, centrality, distances and communities."""
