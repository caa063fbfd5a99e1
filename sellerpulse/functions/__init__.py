"""Column and DataFrame helpers shared by the operators: rounding, dates, ordering, statistics."""
