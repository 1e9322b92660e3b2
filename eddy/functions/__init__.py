"""Column expressions: tokenising, normalising, hashing and matching text."""
