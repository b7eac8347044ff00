"""Finding and redacting personal data and secrets, with SQL functions only."""
