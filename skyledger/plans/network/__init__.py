"""Graph analysis of the route network: shortest paths, PageRank, connected components and community detection."""
