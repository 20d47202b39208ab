"""Query plan helpers that keep windows, rankings and joins distributed across the cluster."""
