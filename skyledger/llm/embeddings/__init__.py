"""Near-duplicate vector detection using range search over a robustly pruned neighbour graph."""
