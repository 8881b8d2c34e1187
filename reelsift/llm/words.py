"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelsift.llm.batches import get_offsets

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


class Hashes(NamedTuple):
    """One list of hashes per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Hashes":
        """Filter the values by a boolean mask, preserving one list per text."""
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every bit affects all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(texts: pa.Array) -> Hashes:
    """Hash each text's words in order, after lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    all_hashes = Hashes(hashes[encoded.indices.to_numpy()], get_offsets(word_lists))
    return all_hashes.where(pc.binary_length(words).to_numpy() > 0)


def shingle_sets(words: Hashes, width: int) -> Hashes:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    sizes, n_words = words.sizes, len(words.values)
    n_remaining = np.repeat(words.offsets[1:], sizes) - np.arange(n_words)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    shingle_hashes = np.zeros(n_words, np.uint64)
    for shift in range(width):
        shingle_hashes *= np.uint64(GOLDEN_GAMMA)
        np.add(
            shingle_hashes,
            padded[shift : shift + n_words],
            out=shingle_hashes,
            where=n_remaining > shift,
        )
    is_shingle_start = n_remaining >= width
    is_shingle_start[words.offsets[:-1][sizes > 0]] = True
    return _deduplicate_hashes(
        Hashes(shingle_hashes, words.offsets).where(is_shingle_start)
    )


def _deduplicate_hashes(hashes: Hashes) -> Hashes:
    for start, end in pairwise(hashes.offsets.tolist()):
        hashes.values[start:end].sort()
    is_first = np.ones(len(hashes.values), bool)
    is_first[1:] = hashes.values[1:] != hashes.values[:-1]
    is_first[hashes.offsets[:-1][hashes.sizes > 0]] = True
    return hashes.where(is_first)
