"""DataFrame operations that prepare, explore and evaluate flight data."""
