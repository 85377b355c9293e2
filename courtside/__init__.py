"""courtside: tennis match, player and ranking analytics as Spark jobs.

The package loads archived CSV files and saved ranking pages into typed tables,
stages them, builds the analytics tables (marts), checks their quality and keeps
type-2 history.  Every function takes and returns DataFrames; only the modules in
``courtside.sources`` touch storage, and every path is an argument.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs", "models"]
