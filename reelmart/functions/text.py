"""Helpers for titles and pipe-delimited lists. Trimming removes only outer U+0020 spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_replace,
    split,
    trim,
    when,
)

from reelmart.functions import ColumnOrName, as_column

# The source chart marks duplicate entries of a movie with " (dup)", " (dup2)", ...
DUPLICATE_MARKER_PATTERN = r" \(dup[0-9]*\)"


def normalize_title(title: ColumnOrName) -> Column:
    """Remove duplicate markers from the title and trim it."""
    title = as_column(title)
    without_markers = regexp_replace(title, DUPLICATE_MARKER_PATTERN, "")
    # The cheap substring check lets nearly all rows skip the regex.
    return trim(when(title.contains(" (dup"), without_markers).otherwise(title))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def split_names(pipe_list: ColumnOrName) -> Column:
    """Split a list into trimmed, non-empty names, keeping order and duplicates. Null stays null."""
    text = trim(pipe_list)
    has_padding = text.contains(" |") | text.contains("| ")
    unpadded = when(has_padding, regexp_replace(text, r" *\| *", "|")).otherwise(text)
    return array_remove(split(unpadded, r"\|"), "")


def split_distinct_names(pipe_list: ColumnOrName, without: str | None = None) -> Column:
    """Split a list into distinct names in first-seen order, excluding the `without` placeholder."""
    names = array_distinct(split_names(pipe_list))
    return names if without is None else array_remove(names, without)
