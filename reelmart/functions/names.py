"""Normalization of person names so that spelling variants can be matched."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat,
    lower,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    upper,
)

from reelmart.functions import ColumnOrName

# Combining accents for Latin, Greek and Cyrillic. In other scripts, marks are part of the letter.
COMBINING_MARKS_PATTERN = r"[\u0300-\u036f]"
ACCENTED_CODE_POINTS = range(0xC0, 0x2000)
# A single character counts as an initial only in scripts that have letter case.
INITIAL_PATTERN = r"\p{Ll}"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the `translate` arguments that strip accents and strokes from lowercase letters."""
    translation = {}
    for letter in filter(str.islower, map(chr, ACCENTED_CODE_POINTS)):
        base = (
            re.sub(COMBINING_MARKS_PATTERN, "", unicodedata.normalize("NFD", letter))
            or letter
        )
        stroke_match = re.fullmatch(
            r"LATIN SMALL LETTER (\w) WITH STROKE", unicodedata.name(base[0])
        )
        base = stroke_match[1].lower() if stroke_match else base
        if len(base) == 1 and base != letter:
            translation[letter] = base
    return "".join(translation), "".join(translation.values())


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into case-folded tokens without accents or periods, given names first."""
    # Uppercase first to fold letters such as the sharp s, whose uppercase form is two letters.
    uppercased = regexp_replace(upper(name), "ẞ", "SS")
    folded = regexp_replace(
        translate(lower(uppercased), *_build_accent_translation()),
        COMBINING_MARKS_PATTERN,
        "",
    )
    given_first = regexp_replace(folded, r"\A([^,]*),([^,]*)\z", "$2 $1")
    space_delimited = trim(regexp_replace(given_first, r"[\s\p{Z}.,]+", " "))
    initials_first = regexp_replace(
        space_delimited, rf"\A(\S{{2,}}) ((?:\S+ )*{INITIAL_PATTERN})\z", "$2 $1"
    )
    return array_remove(split(initials_first, " "), "")


def is_initial(word: Column) -> Column:
    """Check whether a token from `tokenize_name` is an initial."""
    return word.rlike(rf"\A{INITIAL_PATTERN}\z")


def build_name_key(tokens: ColumnOrName) -> Column:
    """Build a match key that ignores the order of full words but preserves that of initials."""
    full_words = sort_array(F.filter(tokens, lambda word: ~is_initial(word)))
    return array_join(concat(F.filter(tokens, is_initial), full_words), " ")


def generate_abbreviations(tokens: ColumnOrName) -> Column:
    """Return the abbreviated forms of a tokenized name.

    For example, "ann bea lee" gives "a b lee", "ann b lee", "a bea lee" and "a lee".
    """
    full_name = array_join(tokens, " ")
    abbreviations = (
        regexp_replace(full_name, r"(\S)\S* ", "$1 "),
        regexp_replace(full_name, r"(?<= )(\S)\S* ", "$1 "),
        regexp_replace(full_name, r"\A(\S)\S* ", "$1 "),
        regexp_replace(full_name, r"\A(\S).* ", "$1 "),
    )
    return array_remove(array_distinct(array(*abbreviations)), full_name)
