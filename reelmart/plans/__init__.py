"""Warehouse pipelines: staging, the star schema and the daily job that rebuilds them."""
