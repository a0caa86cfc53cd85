"""Encode texts as token ids with a `tokenizers` vocabulary, caching the ids of each distinct word.

A byte-level BPE token never spans the boundary from a visible character to whitespace, or from a
letter to punctuation. Splitting texts at those boundaries does not change their ids, and the
resulting pieces repeat so often that caching them saves most of the work. Other tokenizer types
receive the texts unsplit.
"""

import json
import os
import re
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmart.llm import arrays
from reelmart.llm.tasks import WorkerCache, iter_text_slices
from reelmart.llm.words import strings_from_offsets, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MEMO_BYTES = 20 * 1024**2
# `tokenizers` result objects use roughly 100 times the memory of their input text.
TOKENIZER_BATCH_BYTES = 128 * 1024
PUNCTUATION = ".,!?;:"
# Pieces that the pre-tokenizer never splits further: ASCII and common accented Latin letters.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
# The byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = dict(enumerate(range(256))) | dict(
    zip(UNPRINTABLE_BYTES, count(0x100))
)


class Encoder:
    """Cached equivalent of `Tokenizer.encode(text, add_special_tokens=False)`; null is empty text."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._may_cut = _preserves_word_boundaries(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = (
            _find_word_ends(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget_rare_pieces()
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, strings_from_offsets(data, piece_offsets)]
        ).dictionary_encode()
        uncached_batches = iter_text_slices(
            dict_encoded.dictionary[n_cached:], TOKENIZER_BATCH_BYTES
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_anew, uncached_batches)]
        )
        self._pieces = dict_encoded.dictionary
        use_counts = np.bincount(
            dict_encoded.indices[n_cached:].to_numpy(), minlength=len(self._pieces)
        )
        use_counts[:n_cached] += self._uses
        self._uses = use_counts

        ids = self._ids.take(dict_encoded.indices[n_cached:])
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_anew(self, pieces: pa.Array) -> pa.ListArray:
        bpe_tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in bpe_tokenize(_to_byte_level(piece))]
                if self._may_cut and PLAIN_WORD_PATTERN.fullmatch(piece)
                else self._tokenizer.encode(piece, add_special_tokens=False).ids
            )
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return arrays.list_array(
            flat_ids, arrays.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        )

    def _forget_rare_pieces(self) -> None:
        """Evict cache entries at or below the median use count and halve the remaining counts."""
        keep_mask = self._uses > np.median(self._uses)
        self._pieces, self._ids = self._pieces.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask] // 2


def broadcast_encoder(
    spark: SparkSession, path: str | None = None, special_as_text: bool = False
) -> WorkerCache[Encoder]:
    """Broadcast an encoder to the workers. The tokenizer file only needs to exist on the driver.

    `path` defaults to the byte-level vocabulary in `$TOKENIZER_DIR`. Special token strings in a
    text are encoded as special tokens unless `special_as_text` is set.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return WorkerCache(
        spark, Encoder, tokenizer_path.read_text(encoding="utf-8"), special_as_text
    )


def _to_byte_level(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(BYTE_TO_UNICODE)


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or re.search(rf"[\s{PUNCTUATION}]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_ends(data: bytes) -> np.ndarray:
    """Flag each space or newline after a visible character, and punctuation after a letter."""
    padded = b"   " + data + b"\0"
    octets = np.frombuffer(padded, np.uint8)
    is_space_or_newline = (octets[3:] == 0x20) | (octets[3:] == 0x0A)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    may_follow_whitespace = (octets[1:-2] == 0xC2) | (octets[:-3] - np.uint8(0xE1) < 3)
    punctuation_table = bytes(chr(byte) in PUNCTUATION for byte in range(256))
    is_punctuation = np.frombuffer(padded.translate(punctuation_table), bool)
    follows_letter = (octets[2:-1] | 0x20) - np.uint8(ord("a")) < 26
    return (is_space_or_newline & (octets[2:-1] > 0x20) & ~may_follow_whitespace) | (
        is_punctuation[3:] & follows_letter
    )
