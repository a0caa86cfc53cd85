"""Fuzzy matching and entity resolution for mistyped titles, similar casts and name variants."""
