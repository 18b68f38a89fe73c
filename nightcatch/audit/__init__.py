"""Pipeline monitoring: run outcomes, row count trends, and profiling of raw uploads."""
