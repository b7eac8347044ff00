"""Record counts and key checks for schema design and post-load validation."""
