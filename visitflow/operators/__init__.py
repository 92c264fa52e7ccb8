"""DataFrame-to-DataFrame operators: validation, lookup, trajectories, keyed tables."""
