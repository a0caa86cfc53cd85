"""Shingle sets, parity sketches, and pairwise set comparison within a bounded tile.

A parity sketch has one bit per 64-bit hash value, and each shingle toggles the bit for its hash. A
shingle shared by two sets toggles the same bit in both, so the Hamming distance between sketches is
a lower bound on the size of the sets' symmetric difference. XOR-folding preserves this bound.

The full-width sketch is never materialized. For the join, it is split into blocks, each
fingerprinted by the XOR of its set bit positions. For the Hamming filter, it is folded into a few
64-bit words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from reelmart.llm import arrays
from reelmart.llm.words import split_words

# Band b holds the sets with more than 2**(b - 1) and at most 2**b shingles.
NUM_BANDS = 32
# Sketch bits per allowed difference, enough that few differences cancel out during folding.
BITS_PER_DIFFERENCE = 8
MAX_WORDS_PER_BATCH = 1 << 20


class Sets(NamedTuple):
    """Sets of shingle hashes. Set i is `hashes[bounds[i]:bounds[i + 1]]`, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return Sets(
            self.hashes[arrays.concat_ranges(self.bounds[indices], sizes)],
            arrays.lengths_to_offsets(sizes),
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        sets = np.split(self.hashes, self.bounds[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in `words`, and the minimum Jaccard similarity for a match in `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 50 to 100 percent"
            )

    def max_difference(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def spare_blocks(self, band: int) -> int:
        """Return how many blocks a set emits beyond the minimum set by the pigeonhole principle."""
        return self.max_difference(1 << band) // 6

    def blocks(self, band: int) -> int:
        """Return the number of blocks per sketch, sized so every set can skip its sparsest ones."""
        return (self.max_difference(1 << band) + 1 + self.spare_blocks(band)) * 5 // 4


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Sets:
    """Hash each text's distinct lowercased word shingles. Short texts are padded to one shingle."""
    words = split_words(texts, lower=True)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.ids
    ]
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = np.maximum(words.counts + padding - shingle_size + 1, 0)

    window_hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset, multiplier in enumerate(
        arrays.splitmix64(np.arange(shingle_size)) | np.uint64(1)
    ):
        window_hashes += word_hashes[offset : offset + len(window_hashes)] * multiplier
    starts = arrays.lengths_to_offsets(words.counts + padding)[:-1]
    hashes = arrays.splitmix64(
        window_hashes[arrays.concat_ranges(starts, shingle_counts)]
    )
    bounds = arrays.lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_distinct = arrays.is_run_start(hashes)
    is_distinct[bounds[:-1][shingle_counts > 0]] = True
    return Sets(
        hashes[is_distinct],
        arrays.lengths_to_offsets(arrays.row_sums(is_distinct, bounds)),
    )


def compute_blocking_keys(
    sets: Sets, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened join keys and per-set offsets. A key modulo `NUM_BANDS` is its band.

    A matching pair joins in the band of its larger set. The two sketches differ in at most
    `max_difference` blocks, so if both sets emit `max_difference` + 1 + `spare_blocks` keys in the
    same order (densest block first), they share at least 1 + `spare_blocks` keys.
    """
    sizes = sets.sizes
    max_match_size = sizes + similarity.max_difference(sizes)
    keys = [np.empty(0, np.uint64)]
    set_id_chunks = [np.empty(0, np.int64)]
    for band in range(NUM_BANDS):
        band_set_ids = np.flatnonzero(
            (sizes <= 1 << band) & (2 * max_match_size > 1 << band)
        )
        if len(band_set_ids):
            fingerprints = _fingerprint_blocks(
                sets.take(band_set_ids), similarity.blocks(band)
            )
            key_counts = (
                similarity.max_difference(sizes[band_set_ids])
                + 1
                + similarity.spare_blocks(band)
            )
            selected = fingerprints[
                np.arange(fingerprints.shape[1]) < key_counts[:, None]
            ]
            keys.append(selected * np.uint64(NUM_BANDS) + np.uint64(band))
            set_id_chunks.append(np.repeat(band_set_ids, key_counts))
    set_ids = np.concatenate(set_id_chunks)
    keys_by_set = np.concatenate(keys)[np.argsort(set_ids, kind="stable")]
    return keys_by_set.view(np.int64), arrays.lengths_to_offsets(
        np.bincount(set_ids, minlength=len(sizes))
    )


def build_foldable_sketches(sets: Sets, similarity: SimilarityConfig) -> pa.ListArray:
    """Build each set's sketch with a power-of-two number of 64-bit words, so it can be refolded."""
    min_width = BITS_PER_DIFFERENCE * similarity.max_difference(sets.sizes) // 64
    widths = np.int64(1) << np.frexp(min_width)[1]
    bounds = arrays.lengths_to_offsets(widths)
    set_ids = arrays.row_indices(sets.bounds)
    bit_positions = 64 * bounds[set_ids] + (
        sets.hashes.view(np.int64) & (64 * widths - 1)[set_ids]
    )
    return arrays.list_array(
        _build_parity_words(bit_positions, bounds[-1]).view(np.int64), bounds
    )


def passes_hamming_filter(
    sketches: pa.ListArray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of the pairs whose set sizes and Hamming distance do not rule out a match.

    Each pair is compared after folding both sketches to the narrower width.
    """
    widths = sketches.value_lengths().to_numpy()
    words = sketches.flatten().to_numpy()
    set_ids = arrays.row_indices(arrays.lengths_to_offsets(widths))
    word_positions = arrays.concat_ranges(np.zeros_like(widths), widths)
    distance = np.abs(sizes[left] - sizes[right])
    pair_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(widths):
        folded = np.zeros((len(widths), width), np.uint64)
        np.bitwise_xor.at(
            folded.reshape(-1),
            set_ids * width + word_positions % width,
            words.view(np.uint64),
        )
        pairs = np.flatnonzero(pair_widths == width)
        hamming_distance = _count_bits(
            np.bitwise_xor, folded, left[pairs], right[pairs]
        )
        distance[pairs] = np.maximum(distance[pairs], hamming_distance)
    scaled_limit = (100 - similarity.percent) * (sizes[left] + sizes[right])
    return (100 + similarity.percent) * distance <= scaled_limit


def compute_intersection_sizes(
    sets: Sets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each pair of sets."""
    _, element_ids, frequencies = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    width = -(-int(is_shared.sum()) // 64)
    bit_positions = (
        arrays.row_indices(sets.bounds) * 64 * width
        + (np.cumsum(is_shared) - 1)[element_ids]
    )
    bitsets = _build_parity_words(
        bit_positions[is_shared[element_ids]], len(sets.sizes) * width
    )
    return _count_bits(
        np.bitwise_and, bitsets.reshape(len(sets.sizes), width), left, right
    )


def _fingerprint_blocks(sets: Sets, num_blocks: int) -> np.ndarray:
    """Return one row of block fingerprints per set, ordered densest block first."""
    shape = len(sets.sizes), num_blocks
    block_ids = ((sets.hashes >> np.uint64(32)) * np.uint64(num_blocks)) >> np.uint64(
        32
    )
    cell_ids = arrays.row_indices(sets.bounds) * num_blocks + block_ids.astype(np.int64)
    run_starts = np.flatnonzero(arrays.is_run_start(cell_ids))
    fingerprints = np.tile(arrays.splitmix64(np.arange(num_blocks)), shape[0])
    fingerprints[cell_ids[run_starts]] ^= np.bitwise_xor.reduceat(
        sets.hashes, run_starts
    )
    bit_counts = np.bincount(cell_ids, minlength=len(fingerprints)).reshape(shape)
    order = np.argsort(
        -np.minimum(bit_counts, 127).astype(np.int8), axis=1, kind="stable"
    )
    return np.take_along_axis(fingerprints.reshape(shape), order, axis=1)


def _build_parity_words(bit_positions: np.ndarray, num_words: int) -> np.ndarray:
    """Toggle the given bits in a zero-initialized array of 64-bit words."""
    packed = np.zeros(num_words, np.uint64)
    np.bitwise_xor.at(
        packed,
        bit_positions >> 6,
        np.uint64(1) << (bit_positions & 63).astype(np.uint64),
    )
    return packed


def _count_bits(
    bitwise_op: Callable, packed: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.int64)
    batch_size = 1 + MAX_WORDS_PER_BATCH // (packed.shape[1] + 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        combined = bitwise_op(
            packed.take(left[batch], axis=0), packed.take(right[batch], axis=0)
        )
        counts[batch] = np.bitwise_count(combined).sum(axis=1)
    return counts
