"""Order-preserving packing of documents into fixed-length training sequences.

The corpus is range-partitioned by id into shards of roughly equal size, so the texts are shuffled
only once. Within each shard, dynamic programming chooses the sequence boundaries.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.batches import binary_array, iter_chunks, iter_groups
from reelsift.llm.inputs import prepare_texts
from reelsift.llm.merging import BpeEncoder
from reelsift.llm.pretokenizer import build_pretokenizer
from reelsift.llm.vocabulary import Vocabulary
from reelsift.operators.ordered import with_preceding_sum
from reelsift.workspace import materialize, scratch_scope

SHARD_BYTES = 2 << 20
MAX_SHARDS = 1 << 21
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, token_bytes binary"
)
_ROW_OVERHEAD_BYTES = 64
_SENTENCE_ENDINGS = (b".", b"!", b"?", b'."', b'!"', b'?"', b".)")
_BREAK_MARKERS = (b"\n", "。".encode())


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, in padding tokens. Document boundaries cost nothing.

    A sentence longer than ``stride`` tokens may also be split every ``stride`` tokens.
    """

    between_sentences: int = 16
    within_sentence: int = 48
    stride: int = 32


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    window: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents, each followed by ``separator_id``, into sequences of up to ``window`` tokens.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    document piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id`` (increasing with ``doc_id``, but not consecutive), ``offset`` within that
    sequence, and ``token_bytes`` (token ids as little-endian 32-bit integers). Each shard minimises
    padding plus penalties while preserving order. Shard boundaries depend only on the data, and
    the shard size exceeds ``shard_bytes`` only as needed to stay within ``MAX_SHARDS``.

    A null or empty text yields only its separator, and a long text spans as many sequences as
    needed. Null and duplicate ids are handled by ``inputs.deduplicate_by_id``. Empty input returns
    no rows.
    """
    texts = prepare_texts(docs)
    shard_start_ids = _compute_shard_boundaries(texts, shard_bytes)
    packer = _Packer(
        BpeEncoder(vocabulary, build_pretokenizer()), separator_id, window, penalties
    )

    @F.arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_start_ids[1:], doc_ids.to_numpy(), side="right"),
            pa.int32(),
        )

    n_partitions = min(
        len(shard_start_ids),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        texts.withColumn("shard", assign_shard("doc_id"))
        .repartitionById(max(n_partitions, 1), "shard")
        .sortWithinPartitions("doc_id")
        .mapInArrow(packer.pack_shards, PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, padding_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and padded ``token_bytes``.

    Sequences whose length is a power of two are not padded; all others are padded to ``window``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_bytes")))[
        "token_bytes"
    ]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    n_tokens = F.sum("length")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    padded = F.rpad(
        concatenated, 4 * padded_length, F.lit(padding_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id")
    return sequences.agg(n_tokens.alias("n_tokens"), padded.alias("token_bytes"))


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split points, from 0 to the last position, that minimise padding plus penalties.

    A split's value (cumulative cost plus position) is the previous split's value plus ``window``
    and its own penalty. The best predecessor is therefore a sliding-window minimum, read from the
    head of a monotonic queue that increases in both value and position.
    """
    predecessors = {}
    queue = deque([(0, 0)])
    for position, penalty in zip(positions, penalties):
        while position - queue[0][1] > window:
            queue.popleft()
        min_value, predecessors[position] = queue[0]
        value = min_value + window + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position))
    splits = [positions[-1]]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    with scratch_scope(texts.sparkSession):
        size = F.octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES
        sizes = materialize(texts.select("doc_id", size.alias("size")))
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        shard = F.expr(f"before div {max(shard_bytes, total_bytes // MAX_SHARDS + 1)}")
        byte_offsets = with_preceding_sum(
            sizes, [], ["doc_id"], F.col("size"), "before"
        )
        start_ids = (
            byte_offsets.groupBy(shard)
            .agg(F.min("doc_id").alias("first"))
            .select("first")
        )
        return np.sort(start_ids.toArrow()["first"].to_numpy())


class _Packer:
    def __init__(
        self,
        encoder: BpeEncoder,
        separator_id: int,
        window: int,
        penalties: SplitPenalties,
    ):
        self.encoder = encoder
        self.separator_id = separator_id
        self.window, self.penalties = window, penalties
        tokens = encoder.vocabulary.tokens
        self.is_stop = np.array([token.endswith(_SENTENCE_ENDINGS) for token in tokens])
        self.is_break = np.array([token.endswith(_BREAK_MARKERS) for token in tokens])
        self.is_spaced = np.array([token.startswith(b" ") for token in tokens])

    def pack_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map(self._pack, iter_groups(batches, "shard"))

    def _pack(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_tokens = self._tokens(shard["text"])
        doc_ends = np.cumsum(doc_tokens)
        splits = np.array(
            find_optimal_splits(*self._possible_cuts(token_ids, doc_ends), self.window)
        )
        piece_bounds = np.union1d(splits, doc_ends)
        starts = piece_bounds[:-1]
        doc_indices = np.searchsorted(doc_ends, starts, side="right")
        sequence_indices = np.searchsorted(splits, starts, side="right") - 1
        return pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": starts - (doc_ends - doc_tokens)[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
                "offset": starts - splits[sequence_indices],
                "token_bytes": binary_array(token_ids.astype("<u4"), piece_bounds),
            }
        )

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count, separators included."""
        encoded = [self.encoder.encode(chunk) for chunk in iter_chunks(texts)]
        token_ids = [
            np.insert(ids, offsets[1:], self.separator_id) for ids, offsets in encoded
        ]
        return np.concatenate(token_ids), np.concatenate(
            [np.diff(offsets) + 1 for _, offsets in encoded]
        )

    def _possible_cuts(
        self, token_ids: np.ndarray, doc_ends: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate split positions and their penalties."""
        is_stop, is_break, is_spaced = (
            table.take(token_ids, mode="clip")
            for table in (self.is_stop, self.is_break, self.is_spaced)
        )
        costs = np.full(len(token_ids) + 1, -1, np.int32)
        costs[1:-1][
            is_break[:-1] | is_stop[:-1] & is_spaced[1:]
        ] = self.penalties.between_sentences
        costs[0] = costs[doc_ends] = 0

        stride = min(self.penalties.stride, self.window)
        boundaries = np.flatnonzero(costs >= 0)
        n_forced = (np.diff(boundaries) - 1) // stride
        steps = np.arange(n_forced.sum()) - np.repeat(
            np.cumsum(n_forced) - n_forced - 1, n_forced
        )
        costs[np.repeat(boundaries[:-1], n_forced) + stride * steps] = (
            self.penalties.within_sentence
        )
        positions = np.flatnonzero(costs >= 0)[1:]
        return positions.tolist(), costs[positions].tolist()
