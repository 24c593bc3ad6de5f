"""Table-level operators: builders, set unification, labelling, nearest-date join, merges."""
