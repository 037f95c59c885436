"""Word shingles, their MinHash signatures and their exact overlaps, as computed inside tasks."""

from collections.abc import Sequence

import numpy as np
import xxhash

# Work is cut into blocks of this many shingles, so that long texts need little memory.
_BLOCK_SIZE = 512
# Shingles that more sets than this share are counted by a matrix product instead of pair by pair.
_RARE_SHINGLE_THRESHOLD = 32


def odd_multipliers(count: int, seed: int, kind: type = np.uint32) -> np.ndarray:
    """Random odd numbers. Multiplying by one permutes the integers of that type."""
    return (
        np.random.default_rng(seed).integers(np.iinfo(kind).max, size=count, dtype=kind)
        | 1
    )


def shingle_set(text: str, width: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of every ``width`` successive words.

    Words are lower-cased and end at white space. Fewer words, but not none, make one shingle.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    count = max(len(words) - width + 1, 1)
    hashes = words[:count].copy()
    for offset in range(1, min(width, len(words))):
        hashes *= 0x9E3779B97F4A7C15
        hashes += words[offset : offset + count]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """A 16-bit label for the smallest shingle under each permutation (Broder, 1997)."""
    values = (shingles >> 32).astype(np.uint32)
    smallest = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK_SIZE):
        block = values[start : start + _BLOCK_SIZE, None] * permutations
        np.minimum(smallest, block.min(axis=0), out=smallest)
    return (smallest * permutations >> 16).astype(np.uint16)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """A matrix whose upper triangle counts the shingles that each two sets share."""
    count, shingles = len(sets), np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    shingles = shingles[order]
    owners = np.repeat(np.arange(count), list(map(len, sets)))[order]
    numbers = _dense_ranks(shingles)
    holders = np.bincount(numbers)[numbers]
    shared = np.zeros((count, count), np.int32)

    rare = (holders > 1) & (holders <= _RARE_SHINGLE_THRESHOLD)
    columns, rows = numbers[rare], owners[rare]
    for step in range(1, min(count, _RARE_SHINGLE_THRESHOLD)):
        same = np.flatnonzero(columns[step:] == columns[:-step])
        np.add.at(shared.ravel(), rows[same] * count + rows[same + step], np.int32(1))

    common = holders > _RARE_SHINGLE_THRESHOLD
    if common.any():
        columns = _dense_ranks(numbers[common])
        rows = owners[common]
        for first in range(0, columns[-1] + 1, _BLOCK_SIZE):
            part = slice(*columns.searchsorted([first, first + _BLOCK_SIZE]))
            incidence = np.zeros((count, _BLOCK_SIZE), np.float32)
            incidence[rows[part], columns[part] - first] = 1
            shared += (incidence @ incidence.T).astype(np.int32)
    return shared


def _dense_ranks(ordered: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
