"""Style and hashed bag-of-words features for the text quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelsift.llm.batches import get_data_bytes, get_offsets, parent_indices
from reelsift.llm.words import shingle_sets, word_hashes

# Character classes whose ratios are used as features. Non-ASCII letters belong to no class.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\_",
    "<>[]{}=",
    "#$%&*+@^`~",
)
REPEAT_DISTANCES = (1, 2, 3)
N_STYLE_FEATURES = len(CHARACTER_KINDS) + len(REPEAT_DISTANCES) + 2
N_WORD_BUCKETS = 256


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per full text, square-root transformed to spread small ratios.

    The style features come first: the ratio of each character class, the ratio of words repeated
    at each of ``REPEAT_DISTANCES``, the ratio of duplicate word trigrams, and the log word count.
    They are followed by the term frequencies, hashed into buckets.
    """
    words = word_hashes(texts)
    text_indices = parent_indices(words.offsets)
    n_texts = len(texts)
    n_words = np.maximum(words.sizes, 1)

    def compute_repeat_ratio(distance: int) -> np.ndarray:
        matches = np.flatnonzero(words.values[distance:] == words.values[:-distance])
        same_text_matches = matches[
            text_indices[matches] == text_indices[matches + distance]
        ]
        return np.bincount(text_indices[same_text_matches], minlength=n_texts) / n_words

    n_duplicate_trigrams = np.maximum(words.sizes - 2 - shingle_sets(words, 3).sizes, 0)
    flat_indices = text_indices * N_WORD_BUCKETS + (
        words.values % np.uint64(N_WORD_BUCKETS)
    ).view(np.int64)
    word_counts = np.bincount(flat_indices, minlength=n_texts * N_WORD_BUCKETS).reshape(
        n_texts, -1
    )
    features = [
        _character_ratios(texts),
        *map(compute_repeat_ratio, REPEAT_DISTANCES),
        n_duplicate_trigrams / n_words,
        np.log(n_words),
        word_counts / n_words[:, None],
    ]
    return np.sqrt(np.column_stack(features)).astype(np.float32)


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data = get_data_bytes(texts)
    offsets = get_offsets(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    n_characters = np.diff(offsets) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in CHARACTER_KINDS
    ]
    return np.column_stack(class_counts) / np.maximum(n_characters, 1)[:, None]
