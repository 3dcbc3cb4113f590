"""Generic DataFrame operators: keyed merges, dense numbering, validation, metrics."""
