"""DataFrame-to-DataFrame operators: the comparison and what builds on it."""
