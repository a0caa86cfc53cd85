"""Tokenize batches of text into word ids without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text batch. Text i has `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offsets. Nulls are treated as empty."""
    _, offset_buffer, data = (
        filled := texts.fill_null("").cast(pa.large_string())
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array by slicing UTF-8 `data` between consecutive offsets."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts into non-empty words on ASCII `separators`; `lower` lowercases A-Z only."""
    words, offsets = split_word_strings(texts, separators, lower)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_word_strings(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but return the words as strings instead of ids."""
    data, text_offsets = to_utf8_bytes(texts)
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    word_bytes = data.translate(LOWERCASE_TABLE if lower else None, separators)
    return strings_from_offsets(
        word_bytes, lengths_to_offsets(lengths)
    ), np.searchsorted(starts, text_offsets)


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is not found."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )
