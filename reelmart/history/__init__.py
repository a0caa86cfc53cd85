"""Catalogue history, derived from snapshots of past full loads."""
