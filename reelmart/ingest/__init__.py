"""Ingestion of CSV deliveries into the raw table: landing, auditing, parsing and quarantine."""
