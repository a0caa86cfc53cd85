"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "x",
    "two words",
    "Two  WORDS\n",
    "Ünï\u00a0cödé 漢字 😀 İ e\u0301 \x00 \x1c\u2003 \u0085 end",
    "same line\nsame line\n\n \nsame line\r\n \nsame line",
    "#*$%&|<> !!! ...",
    "a " * 3000,
    "w" * 50_000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def reference_tokenize(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list:
    """Split text into words with a pure-Python reference tokenizer."""
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Build (doc_id, text) rows, adding edge-case texts, a duplicate row and duplicate/null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(-1, 70)),
        (None, generate_text(-2, 60)),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame, with extra columns to test name collisions."""
    docs_df = create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.withColumns({name: lit("extra") for name in extra_columns})
