"""Operators Spark lacks, composed from DataFrame operations: type-2 history,
graph algorithms over the match graph, and a sequential rating fold."""
