"""Data sources and storage: input tables, the warehouse and scratch space."""
