"""Encode a task's pretokenized text slices as BPE token ids, merging each distinct slice once."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from reelsift.llm.batches import binary_array, get_data_bytes, iter_chunks, get_offsets
from reelsift.llm.pretokenizer import Pretokenizer
from reelsift.llm.vocabulary import Vocabulary

MAX_CACHED_SLICES = 300_000
_MAX_SHORT_BYTES = 48
_SCAN_BYTES = 1 << 17
_NO_RANK = np.iinfo(np.int32).max


class BpeEncoder:
    """Byte-level BPE encoder. The lowest-ranked pair merges first, and the leftmost wins ties.

    The encoder is serialized without lookup tables or cached results; each task builds its own.
    """

    def __init__(self, vocabulary: Vocabulary, pretokenizer: Pretokenizer):
        self.vocabulary = vocabulary
        self.pretokenizer = pretokenizer
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        starts, n_bytes = [], 0
        for chunk in iter_chunks(texts, _SCAN_BYTES):
            starts.append(self.pretokenizer.slice_starts(chunk) + n_bytes)
            n_bytes += len(get_data_bytes(chunk))
        bounds = np.concatenate([*starts, [n_bytes]])
        slices = binary_array(get_data_bytes(texts), bounds).dictionary_encode()
        distinct = slices.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(distinct), pa.large_binary()).take(
            slices.indices
        )
        first_slices = np.searchsorted(bounds, get_offsets(texts))
        return (
            get_data_bytes(packed).view(np.int32),
            get_offsets(packed)[first_slices] // 4,
        )

    def _packed_ids(self, slices: list[bytes]) -> list[bytes]:
        """Return each slice's 32-bit token ids packed as bytes. Short slices are cached."""
        if not 0 < len(self._cache) <= MAX_CACHED_SLICES + len(self._whole_tokens):
            self._cache = dict(self._whole_tokens)
        cached = list(map(self._cache.get, slices))
        cache_misses = [piece for piece, ids in zip(slices, cached) if ids is None]
        merged = self._merge_short(
            [piece for piece in cache_misses if len(piece) <= _MAX_SHORT_BYTES]
        )
        self._cache.update(merged)
        return [
            ids or merged.get(piece) or self._merge_long(piece)
            for piece, ids in zip(slices, cached)
        ]

    def _merge_short(self, slices: list[bytes]) -> dict[bytes, bytes]:
        """Merge many slices at once, as rows of a matrix that shrinks by one column per step.

        A slice is added when the matrix width equals its length, and removed when no merge applies.
        """
        pieces = np.array(slices, object)
        data = np.frombuffer(b"".join(slices), np.uint8)
        lengths = np.fromiter(map(len, slices), np.int64, len(slices))
        starts = np.cumsum(lengths) - lengths
        max_length = lengths.max(initial=0)
        merged = {}
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.vstack(
                [ids, self._byte_ids[data[starts[new_rows, None] + np.arange(width)]]]
            )
            merges = self._merge_numbers(ids[:, :-1], ids[:, 1:])
            done = (merges < 0).all(axis=1)
            merged.update(
                zip(pieces[rows[done]], ids[done].view(f"V{4 * width}")[:, 0].tolist())
            )
            if width > 1:
                rows = rows[~done]
                ids = ids[~done]
                merges = merges[~done]
                positions = self._outcomes[0][merges].argmin(axis=1)[:, None]
                ids = np.where(
                    np.arange(width - 1) < positions, ids[:, :-1], ids[:, 1:]
                )
                merged_ids = self._outcomes[1][
                    np.take_along_axis(merges, positions, axis=1)
                ]
                np.put_along_axis(ids, positions, merged_ids, axis=1)
        return merged

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one slice of any length in O(n log n) time, using a heap and a linked list."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if merge := self._outcome_of_pair.get((ids[left], ids[right])):
                heapq.heappush(heap, (merge[0], left, ids[left], ids[right], merge[1]))

        for left in range(len(piece)):
            push_pair(left, left + 1)
        while heap:
            _, left, left_id, right_id, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if ids[left] == left_id and ids[right] == right_id:
                ids[left], ids[right] = merged_id, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left], left)
                push_pair(left, next_pos[left])
        return np.array([id_ for id_ in ids if id_ is not None], np.int32).tobytes()

    def _merge_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each id pair's row index in the vocabulary's merge table, or -1 if absent."""
        return self._pairs.get_indexer(_pair_keys(left, right).ravel()).reshape(
            left.shape
        )

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(_pair_keys(*self.vocabulary.merges.T[:2]))

    @cached_property
    def _outcomes(self) -> np.ndarray:
        """Merge ranks and merged token ids, each ending with a sentinel for "no merge"."""
        return np.vstack([self.vocabulary.merges[:, 2:], [_NO_RANK, 0]]).T.astype(
            "i4", order="C"
        )

    @cached_property
    def _outcome_of_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        left, right, ranks, merged_ids = self.vocabulary.merges.T.tolist()
        return dict(zip(zip(left, right), zip(ranks, merged_ids)))

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self.vocabulary.tokens.index(bytes([b])) for b in range(256)], np.int32
        )

    @cached_property
    def _whole_tokens(self) -> dict[bytes, bytes]:
        tokens = self.vocabulary.tokens if self.vocabulary.whole_slices else []
        return dict(
            zip(tokens, np.arange(len(tokens), dtype=np.int32).view("V4").tolist())
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x9E3779B1 + right
