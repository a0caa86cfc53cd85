"""Models that impute missing catalogue values, segment movies and recommend actors."""
