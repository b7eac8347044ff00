"""Single-pass sketches and counts for profiling very large loads."""
