"""Analytical reports on the movie data and its star schema."""
