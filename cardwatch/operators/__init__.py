"""DataFrame-to-DataFrame transforms: history, temporal joins, sequences, fraud rules, checks."""
