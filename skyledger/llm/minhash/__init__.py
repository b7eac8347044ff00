"""Near-duplicate document detection using bottom-k MinHash sketches of word shingles."""
