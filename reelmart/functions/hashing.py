"""XXH64 of whole numbers in NumPy arrays, equal to SQL's `xxhash64` of the same values."""

import numpy as np

P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4, P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
SEED = 42


def hash_long(values: np.ndarray) -> np.ndarray:
    """`xxhash64(value)` for each bigint."""
    bits = _rotate_left(values.astype(np.uint64) * P2, 31) * P1 ^ (SEED + P5 + 8)
    return _finalize_hash(_rotate_left(bits, 27) * P1 + P4)


def hash_int(value: int, seeds: np.ndarray) -> np.ndarray:
    """`xxhash64(x, value)` for an int, where each seed is an `xxhash64(x)`."""
    bits = (seeds.astype(np.uint64) + (P5 + 4)) ^ (value % 2**32 * P1 % 2**64)
    return _finalize_hash(_rotate_left(bits, 23) * P2 + P3)


def _rotate_left(bits: np.ndarray, by: int) -> np.ndarray:
    return bits << by | bits >> (64 - by)


def _finalize_hash(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 33) * P2
    bits = (bits ^ bits >> 29) * P3
    return (bits ^ bits >> 32).astype(np.int64)
