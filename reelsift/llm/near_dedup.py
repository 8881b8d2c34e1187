"""Near-duplicate detection with fast similarity sketches, LSH banding and exact verification.

Duplicates and shared passages can make a bucket arbitrarily large, so the document pairs within a
bucket are never enumerated.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Similar documents share at least ``m`` bands, so their smallest shared bucket is never among a
   document's ``m - 1`` largest. Those buckets, which is where shared passages land, are skipped.
3. Each candidate is compared with one central document of its buckets, its pivot (the ``home``
   column), and assigned to a ring by Jaccard distance. Ring 0 is linked directly to the pivot,
   which resolves most clusters regardless of size.
4. Rings that share a bucket are compared in tiles of bounded size, unless the triangle
   inequality rules out a match. Each tile emits at most one edge per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.sampling import hash_bucket
from reelsift.llm.batches import (
    chunked_udf,
    list_array,
    get_offsets,
    parent_indices,
    matrix_to_list_array,
    run_boundaries,
    iter_groups,
)
from reelsift.llm.components import connected_components, local_connected_components
from reelsift.llm.inputs import prepare_texts
from reelsift.llm.sketching import LshBanding
from reelsift.llm.words import shingle_sets, word_hashes
from reelsift.operators.keyed import materialize_lookup
from reelsift.workspace import materialize, materialize_and_clean_up

BLOCK_DOCUMENTS = 512
_SHINGLES_PER_DOCUMENT = 1024
_COLUMNS_PER_PRODUCT = 2048


def find_near_duplicates(
    docs: DataFrame,
    threshold_percent: int = 80,
    shingle_words: int = 5,
    banding: LshBanding = LshBanding(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster documents whose word shingle sets have at least the given Jaccard similarity.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored. Returns one row per id:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``kept``. Every match is verified against the full sets of 64-bit shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle; null, empty and blank texts match nothing. Long texts are not truncated. Null
    and duplicate ids are handled by ``inputs.deduplicate_by_id``. Empty input returns no rows.
    """
    if not 0 < threshold_percent < 100:
        raise ValueError("the threshold must lie between 0 and 100 percent")
    min_shared_bands = banding.assured_bands(threshold_percent / 100)

    def build() -> DataFrame:
        texts = prepare_texts(docs)
        sketches = materialize(_compute_sketches(texts, shingle_words, banding))
        unique_sketches = materialize(_deduplicate_sketches(sketches))
        candidates = materialize(_find_candidates(unique_sketches, min_shared_bands))
        sets = materialize(
            _candidate_shingle_sets(texts, _assign_pivots(candidates), shingle_words)
        )
        rings = materialize(_assign_rings(sets, threshold_percent))
        tiles = _build_tiles(sets, rings, candidates, block_documents)
        link_tiles = partial(_link_tiles, threshold_percent=threshold_percent)
        edges = tiles.mapInArrow(link_tiles, "node bigint, other bigint").union(
            rings.where(F.col("ring.no") == 0).select("doc_id", "ring.home")
        )
        return _assign_components(
            sketches, unique_sketches, connected_components(edges)
        )

    return materialize_and_clean_up(docs.sparkSession, build)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: LshBanding
) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        sets = shingle_sets(word_hashes(chunk), shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets.values[a:b]) for a, b in pairwise(sets.offsets)
        ]
        columns = [
            pa.array(sets.sizes),
            pa.array(digests),
            matrix_to_list_array(banding.buckets(sets)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    sketch_udf = chunked_udf(
        sketch_chunk, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    return texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )


def _find_candidates(unique_sketches: DataFrame, min_shared_bands: int) -> DataFrame:
    """Return the documents that are in at least ``min_shared_bands`` shared buckets.

    ``buckets`` omits the ``min_shared_bands - 1`` largest. ``company`` is the total size of all
    the document's shared buckets.
    """
    members = unique_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    shared_buckets = (
        members.join(
            materialize_lookup(bucket_sizes.where(F.col("size") > 1)), "bucket"
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "bucket")))["bucket"].alias(
                "buckets"
            ),
            F.sum("size").alias("company"),
        )
    )
    prefix_length = F.size("buckets") - min_shared_bands + 1
    return shared_buckets.where(prefix_length > 0).withColumn(
        "buckets", F.slice("buckets", 1, prefix_length)
    )


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Pick each candidate's pivot: the document with the highest ``company`` in two bucket hops."""
    members = candidates.select(
        "doc_id",
        F.struct("company", "doc_id").alias("rank"),
        F.explode("buckets").alias("bucket"),
    )
    leaders = materialize(members.groupBy("bucket").agg(F.max("rank").alias("leader")))
    first_hop = materialize(
        members.join(leaders, "bucket")
        .groupBy("doc_id")
        .agg(F.max("leader").doc_id.alias("step"))
    )
    return first_hop.join(first_hop.toDF("step", "home"), "step").select(
        "doc_id", "home"
    )


def _candidate_shingle_sets(
    texts: DataFrame, pivots: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(chunk: pa.Array) -> pa.Array:
        sets = shingle_sets(word_hashes(chunk), shingle_words)
        return list_array(sets.values.view(np.int64), sets.offsets)

    shingles_udf = chunked_udf(compute_shingles, "array<bigint>")
    candidate_texts = texts.join(materialize_lookup(pivots), "doc_id")
    return candidate_texts.select(
        "doc_id", "home", shingles_udf("text").alias("shingles")
    )


def _assign_rings(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Bin candidates into rings by distance to their pivot, using the max match distance as width."""
    pivot_sets = sets.select(
        F.col("doc_id").alias("home"), F.col("shingles").alias("at_home")
    )
    overlaps = sets.join(pivot_sets.hint("merge"), "home").select(
        "doc_id",
        "home",
        F.size("shingles").alias("n_shingles"),
        (F.size("shingles").cast("bigint") + F.size("at_home")).alias("n_both"),
        F.size(F.array_intersect("shingles", "at_home"))
        .cast("bigint")
        .alias("n_common"),
    )
    width = 100 - threshold_percent
    ring_index = F.expr(
        f"greatest(100 * (n_both - 2 * n_common) - 1, 0) div ({width} * n_either)"
    )
    return overlaps.withColumn("n_either", F.col("n_both") - F.col("n_common")).select(
        "doc_id", "n_shingles", F.struct("home", ring_index.alias("no")).alias("ring")
    )


def _candidate_ring_pairs(rings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the pairs of rings that share a bucket and may contain an undiscovered match."""
    ring_buckets = rings.join(candidates, "doc_id").select(
        "ring", F.explode("buckets").alias("bucket")
    )
    ring_buckets = materialize(ring_buckets.distinct())
    left, right = F.col("ring"), F.col("other")
    is_adjacent = (
        (left.home == right.home) & (right.no - left.no).between(0, 1) & (right.no > 0)
    )
    pairs = ring_buckets.join(ring_buckets.toDF("other", "bucket"), "bucket")
    return (
        pairs.where((left.home < right.home) | is_adjacent)
        .select(left, right)
        .distinct()
    )


def _build_tiles(
    sets: DataFrame, rings: DataFrame, candidates: DataFrame, block_documents: int
) -> DataFrame:
    """Replicate the shingle sets to their tiles, partitioned and sorted by tile.

    Rings are split into blocks, and a tile is a pair of blocks from a candidate ring pair.
    """
    load = F.sum(F.greatest(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT, F.lit(1)))
    block_counts = materialize(
        rings.groupBy("ring").agg(F.ceil(load / block_documents).alias("n_blocks"))
    )

    def explode_block_ids(ring_col: str, n_blocks_col: str) -> Column:
        indices = F.sequence(F.lit(0), F.col(n_blocks_col).cast("int") - 1)
        return F.explode(
            F.transform(indices, lambda index: F.xxhash64(ring_col, index))
        )

    tile_blocks = (
        _candidate_ring_pairs(rings, candidates)
        .join(block_counts, "ring")
        .withColumn("left", explode_block_ids("ring", "n_blocks"))
        .join(block_counts.toDF("other", "n_other_blocks"), "other")
        .withColumn("right", explode_block_ids("other", "n_other_blocks"))
        .where((F.col("ring") != F.col("other")) | (F.col("left") <= F.col("right")))
        .select(
            F.xxhash64("left", "right").alias("tile"),
            F.explode(F.array_distinct(F.array("left", "right"))).alias("block"),
        )
    )
    block_id = F.xxhash64("ring", hash_bucket(["doc_id"], F.col("n_blocks")))
    doc_tiles = (
        rings.join(block_counts, "ring")
        .select("doc_id", block_id.alias("block"))
        .join(tile_blocks, "block")
    )
    tiled = sets.join(doc_tiles, "doc_id").select("tile", "doc_id", "shingles")
    return tiled.repartition("tile").sortWithinPartitions("tile")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold_percent: int
) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        ids = tile["doc_id"].to_numpy()
        offsets = get_offsets(tile["shingles"])
        sizes = np.diff(offsets)
        n_common = _intersection_sizes(
            tile["shingles"].flatten().to_numpy(), parent_indices(offsets), len(ids)
        )
        is_match = 100 * n_common >= threshold_percent * (
            sizes[:, None] + sizes - n_common
        )
        roots = ids[
            local_connected_components(len(ids), *np.nonzero(np.triu(is_match, 1)))
        ]
        yield pa.record_batch({"node": ids[ids != roots], "other": roots[ids != roots]})


def _intersection_sizes(
    shingles: np.ndarray, rows: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of sets using incidence matrix products."""
    order = np.argsort(shingles)
    counts = np.diff(run_boundaries(shingles[order]))
    rows = rows[order][np.repeat(counts > 1, counts)]
    columns = np.repeat(np.arange((counts > 1).sum()), counts[counts > 1])
    n_common = np.zeros((n_sets, n_sets), np.int64)
    for start, end in pairwise(run_boundaries(columns // _COLUMNS_PER_PRODUCT)):
        chunk_columns = columns[start:end] - columns[start]
        incidence = np.zeros((n_sets, chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:end], chunk_columns] = 1
        n_common += (incidence @ incidence.T).astype(np.int64)
    return n_common


def _assign_components(
    sketches: DataFrame, unique_sketches: DataFrame, components: DataFrame
) -> DataFrame:
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    digest_components = (
        unique_sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .where(F.col("component_id").isNotNull() | (F.col("n_copies") > 1))
        .select("digest", component_id)
    )
    return (
        sketches.join(materialize(digest_components), "digest", "left")
        .select("doc_id", "n_shingles", component_id)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
