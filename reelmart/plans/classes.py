"""Business categories for movies and years, defined by lower bounds and report labels."""

from reelmart.functions.measures import MIN_POSITIVE_FLOAT, ThresholdBucketizer

# Placeholders for a missing name or amount, and for a missing rating.
UNKNOWN = "Unknown"
NO_RATING = "No Rating"

MASTERPIECE_RATING = 9.0
BLOCKBUSTER_MILLIONS = 1000

RATING_CATEGORY = ThresholdBucketizer(
    (
        (MASTERPIECE_RATING, "Masterpiece"),
        (8.5, "Excellent"),
        (8.0, "Very Good"),
        (7.5, "Good"),
    ),
    below="Average",
    missing=NO_RATING,
)
BOX_OFFICE_CATEGORY = ThresholdBucketizer(
    (
        (BLOCKBUSTER_MILLIONS, "Blockbuster"),
        (500, "Major Hit"),
        (100, "Hit"),
        (MIN_POSITIVE_FLOAT, "Modest"),
    ),
    below=UNKNOWN,
)
OSCAR_CATEGORY = ThresholdBucketizer(
    ((5, "Oscar Winner (5+)"), (3, "Oscar Winner (3-4)"), (1, "Oscar Winner (1-2)")),
    below="No Oscar",
)
RUNTIME_CATEGORY = ThresholdBucketizer(
    (
        (180, "Epic (3+ hours)"),
        (150, "Long (2.5-3 hours)"),
        (120, "Standard (2-2.5 hours)"),
        (90, "Short (1.5-2 hours)"),
        (1, "Very Short (<1.5 hours)"),
    ),
    below=UNKNOWN,
)
RELEASE_ERA = ThresholdBucketizer(
    (
        (2010, "Modern Era (2010s+)"),
        (2000, "2000s"),
        (1990, "1990s"),
        (1980, "1980s"),
        (1970, "1970s"),
        (1960, "1960s"),
        (1950, "1950s"),
        (1940, "1940s"),
        (1930, "1930s"),
    ),
    below="Classic Era (<1930)",
)

# The year dimension uses coarser era buckets than RELEASE_ERA.
FILM_ERA = ThresholdBucketizer(
    ((2000, "Modern Era"), (1980, "Blockbuster Era"), (1960, "New Hollywood Era")),
    below="Classic Era",
)
CENTURY = ThresholdBucketizer(((2000, "21st Century"),), below="20th Century")
DECADE_LABEL = ThresholdBucketizer(
    (
        (2010, "2010s+"),
        (2000, "2000s"),
        (1990, "1990s"),
        (1980, "1980s"),
        (1970, "1970s"),
        (1960, "1960s"),
        (1950, "1950s"),
    ),
    below="Pre-1950s",
)
