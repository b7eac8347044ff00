"""Key-based lookups, for a single request or in batch for a whole request log."""
