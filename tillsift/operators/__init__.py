"""Table operations: each takes a DataFrame (and small lookups) and returns a DataFrame."""
