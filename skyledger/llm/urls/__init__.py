"""URL filtering with manual allow/block rules, falling back to the labels of pages with similar paths."""
