"""Models trained on the graph, each evaluated on held-out data."""
