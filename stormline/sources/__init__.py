"""Table sources, payload tabulation, loading and report sinks."""
