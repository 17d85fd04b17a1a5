"""Data sinks: published CSV files, per-worker partial results and atomically updated tables."""
