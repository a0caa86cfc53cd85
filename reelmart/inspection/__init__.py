"""Queries that run individual pipeline steps in isolation, for debugging unexpected values.

Every query takes a SparkSession and the directory containing the input tables.
"""
