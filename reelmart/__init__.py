"""Reelmart: a movie catalogue warehouse on Apache Spark.

Cleans raw CSV deliveries, loads them into a tested star schema and builds reports on it.
"""

__version__ = "0.1.0"
