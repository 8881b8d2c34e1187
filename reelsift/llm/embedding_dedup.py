"""Near-duplicate embedding detection using cross-polytope LSH and exact verification.

Two vectors are candidates if one probes the other's home bucket in any hash table. Exact
duplicates are hashed once, and vectors are shuffled only to buckets shared with other vectors.

Dense clusters of near-duplicates skip pairwise comparison. By the triangle inequality, vectors
within half the threshold angle of the centroid are all linked, so they form a clique whose link
counts follow from its size. All other candidates are compared in tiles of bounded size, and each
tile emits one row per linked vector rather than one per pair.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.sampling import hash_bucket
from reelsift.llm.batches import (
    chunked_udf,
    key_values,
    list_array,
    list_array_to_matrix,
    get_offsets,
    parent_indices,
    matrix_to_list_array,
    run_boundaries,
    iter_groups,
)
from reelsift.llm.components import connected_components, local_connected_components
from reelsift.llm.cross_polytope import CrossPolytope, probes_home_bucket
from reelsift.llm.inputs import deduplicate_by_id
from reelsift.operators.keyed import materialize_lookup
from reelsift.sources.tables import create_local_df
from reelsift.workspace import materialize, materialize_and_clean_up

BLOCK_VECTORS = 512
# A vector id, a vector id in the same component, and the number of links this row represents.
_LINK_SCHEMA = "node bigint, other bigint, n bigint"
_TILE_KEYS = ("bucket", "low_block", "high_block")
_ROUNDING_TOLERANCE = 1e-6


def find_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``.

    ``embeddings`` requires ``vec_id`` and ``embedding``; other columns are ignored. The result has
    one row per id: ``vec_id``, ``n_links`` (direct links), ``component_id`` (the smallest id in the
    connected component) and ``kept``. There are no false positives. A pair at the threshold is
    found with probability ``recall`` at any input size, and closer pairs with higher probability.

    Null, empty and zero vectors, and those containing a null, NaN or infinity, are never linked.
    Neither are vectors of different dimensions. Exact duplicates with different ids are linked.
    Null and duplicate ids are handled by ``inputs.deduplicate_by_id``. Empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")

    def build() -> DataFrame:
        deduped = deduplicate_by_id(
            embeddings.select(F.col("vec_id").cast("bigint"), "embedding"), "vec_id"
        )
        vectors = deduped.withColumn("digest", _vector_digest(F.col("embedding")))
        index = CrossPolytope.tuned(deduped.count(), min_cosine, recall)
        distinct_vectors = materialize(_hash_distinct_vectors(vectors, index))
        probes = materialize(_shared_bucket_probes(distinct_vectors, index))
        cliques = _clique_links(distinct_vectors, probes, index, min_cosine)
        tiles = _build_tiles(
            distinct_vectors,
            materialize(_assign_blocks(probes, cliques, block_vectors)),
            index,
        )
        link_tiles = partial(_link_tiles, index=index, min_cosine=min_cosine)
        links = materialize(tiles.mapInArrow(link_tiles, _LINK_SCHEMA)).union(cliques)
        return _assign_components(vectors, distinct_vectors, links)

    return materialize_and_clean_up(embeddings.sparkSession, build)


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector).cast("double"))
    has_no_missing = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    halves = [F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")]
    return F.when(
        has_no_missing & (max_abs > 0) & (max_abs < math.inf), F.struct(*halves)
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalize vectors, first dividing by the largest absolute value to avoid overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = get_offsets(vectors)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1]).repeat(np.diff(offsets))
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1])).repeat(np.diff(offsets))
    return list_array(values, offsets)


def _unit_vector_matrix(vectors: pa.Array) -> np.ndarray:
    return list_array_to_matrix(_normalize_vectors(vectors))


def _hash_distinct_vectors(vectors: DataFrame, index: CrossPolytope) -> DataFrame:
    def compute_probes(chunk: pa.Array) -> pa.Array:
        lengths = np.diff(get_offsets(chunk))
        keys = np.empty((len(chunk), index.n_tables, index.n_probes), np.int64)
        for length in np.unique(lengths):
            keys[lengths == length] = index.probes(
                _unit_vector_matrix(chunk.filter(lengths == length))
            )
        return matrix_to_list_array(keys.reshape(len(chunk), -1))

    return (
        vectors.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("n_copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("probes", chunked_udf(compute_probes, "array<bigint>")("embedding"))
    )


def _shared_bucket_probes(
    distinct_vectors: DataFrame, index: CrossPolytope
) -> DataFrame:
    """Return the probes of every home bucket that other vectors also probe, with its size."""
    probes = distinct_vectors.select(
        "vec_id", F.posexplode("probes").alias("probe_no", "bucket")
    )
    is_home = F.col("probe_no") % index.n_probes == 0
    sizes = probes.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max(is_home).alias("is_own")
    )
    shared_buckets = sizes.where(F.col("is_own") & (F.col("size") > 1)).drop("is_own")
    return probes.join(materialize_lookup(shared_buckets), "bucket")


def _clique_links(
    distinct_vectors: DataFrame,
    probes: DataFrame,
    index: CrossPolytope,
    min_cosine: float,
) -> DataFrame:
    """Return one row per clique member, linking it to the smallest id in the clique."""
    # Near-duplicates collide in many buckets, whereas random collisions affect only one or two.
    largest_buckets = materialize(
        probes.groupBy("vec_id")
        .agg(
            F.max(F.struct("size", "bucket")).alias("crowd"),
            F.count("*").alias("n_calls"),
        )
        .where(F.col("n_calls") > index.n_tables // 2)
    )
    if largest_buckets.isEmpty():
        return create_local_df(probes.sparkSession, [], _LINK_SCHEMA)
    # Propagate labels one hop: each vector's cluster is the largest bucket of any colliding vector.
    labeled_probes = probes.join(largest_buckets, "vec_id")
    bucket_labels = labeled_probes.groupBy("bucket").agg(F.max("crowd").alias("crowd"))
    propagated = labeled_probes.drop("crowd").join(materialize(bucket_labels), "bucket")
    clusters = propagated.groupBy("vec_id").agg(F.max("crowd").bucket.alias("crowd"))

    normalize_udf = chunked_udf(_normalize_vectors, "array<double>")
    unit_vector = normalize_udf("embedding").alias("direction")
    members = distinct_vectors.join(materialize_lookup(clusters), "vec_id")
    members = materialize(members.select("vec_id", "n_copies", "crowd", unit_vector))
    centroids = (
        members.select("crowd", F.posexplode("direction").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "center"
            )
        )
    )
    half_angle = math.acos(min_cosine) / 2 * (1 - _ROUNDING_TOLERANCE)
    min_dot = math.cos(half_angle) * F.sqrt(_dot("center", "center"))
    near_centroid = members.join(materialize(centroids), "crowd").where(
        _dot("direction", "center") > min_dot
    )
    clique_members = materialize(near_centroid.select("vec_id", "n_copies", "crowd"))
    totals = clique_members.groupBy("crowd").agg(F.min("vec_id"), F.sum("n_copies"))
    linked = clique_members.join(
        materialize(totals.toDF("crowd", "other", "n")), "crowd"
    )
    return linked.selectExpr("vec_id AS node", "other", "n - n_copies AS n")


def _dot(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _assign_blocks(
    probes: DataFrame, cliques: DataFrame, block_vectors: int
) -> DataFrame:
    """Assign each vector a block in every bucket with pairs to compare, at most one per probe.

    A bucket's largest clique (its core) fills the last blocks, which are never compared with
    each other.
    """
    with_cliques = probes.join(
        cliques.selectExpr("node AS vec_id", "other AS clique"), "vec_id", "left"
    )
    n_core = F.max("n_members")
    n_rest = F.max("size") - F.max("n_members")
    layouts = (
        with_cliques.groupBy("bucket", "size", "clique")
        .agg(F.count("clique").alias("n_members"))
        .groupBy("bucket")
        .agg(
            F.max_by("clique", "n_members").alias("core"),
            F.ceil(n_core / block_vectors).cast("int").alias("n_core_blocks"),
            F.ceil(n_rest / block_vectors).cast("int").alias("n_rest_blocks"),
        )
    )
    core_blocks = F.col("n_core_blocks")
    rest_blocks = F.col("n_rest_blocks")
    in_core = F.col("clique") == F.col("core")
    core_block = rest_blocks + hash_bucket(["vec_id"], core_blocks)
    block = F.when(in_core, core_block).otherwise(hash_bucket(["vec_id"], rest_blocks))
    n_partners = rest_blocks + F.when(in_core, 0).otherwise(core_blocks)
    assignment = F.struct(
        "probe_no", "bucket", block.alias("block"), n_partners.alias("n_partners")
    )
    with_layouts = with_cliques.join(
        materialize(layouts.where(rest_blocks > 0)), "bucket"
    )
    return with_layouts.groupBy("vec_id", "clique").agg(
        F.collect_list(assignment).alias("places")
    )


def _build_tiles(
    distinct_vectors: DataFrame, assignments: DataFrame, index: CrossPolytope
) -> DataFrame:
    """Replicate vectors to their tiles and sort by tile. A tile is a pair of blocks in one bucket.

    Each row carries only the probes that could have collided in the current or an earlier table.
    """
    table_index = F.floor(F.col("probe_no") / index.n_probes)
    probes_so_far = F.filter(
        "places", lambda entry: entry.probe_no < (table_index + 1) * index.n_probes
    )
    return (
        distinct_vectors.join(assignments, "vec_id")
        .select("*", F.inline("places"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .select(
            *("vec_id", "n_copies", "embedding", "bucket", "block"),
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            F.coalesce("clique", "vec_id").alias("clique"),
            probes_so_far["probe_no"].alias("probe_nos"),
            probes_so_far["bucket"].alias("probes"),
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], index: CrossPolytope, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    pruned_batches = (_prune_dissimilar_pairs(batch, min_cosine) for batch in batches)
    for tile in iter_groups(pruned_batches, *_TILE_KEYS):
        left, right = _find_similar_pairs(tile, min_cosine)
        cliques = tile["clique"].to_numpy()
        is_cross_clique = cliques[left] != cliques[right]
        left = left[is_cross_clique]
        right = right[is_cross_clique]
        if not len(left):
            continue
        probes = _probe_keys_up_to_table(tile, index.n_probes)
        left, right = _filter_first_collisions(
            left, right, probes, tile["bucket"][0].as_py()
        )
        ids = tile["vec_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = ids[local_connected_components(len(tile), left, right)]
        yield pa.record_batch({"node": ids, "other": roots, "n": n_links}).filter(
            n_links > 0
        )


def _prune_dissimilar_pairs(batch: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Drop tiles of just two dissimilar vectors, the most common case, in one vectorized pass.

    The first and last tiles are always kept because they may span batch boundaries.
    """
    bounds = np.array(run_boundaries(key_values(batch, *_TILE_KEYS))[1:-1], np.int64)
    pair_starts = bounds[:-1][np.diff(bounds) == 2]
    left, right = (
        _normalize_vectors(batch["embedding"].take(pair_starts + offset))
        for offset in (0, 1)
    )
    products = left.flatten().to_numpy() * right.flatten().to_numpy()
    dissimilar = pair_starts[
        np.add.reduceat(products, get_offsets(left)[:-1])
        < min_cosine - _ROUNDING_TOLERANCE
    ]
    return batch.take(
        np.delete(np.arange(len(batch)), np.append(dissimilar, dissimilar + 1))
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = _unit_vector_matrix(tile["embedding"])
    blocks = tile["block"].to_numpy()
    if tile["low_block"][0] == tile["high_block"][0]:
        left, right = np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine)
        return left[left < right], right[left < right]
    split = np.searchsorted(blocks, blocks[0], side="right")
    left, right = np.nonzero(
        unit_vectors[:split] @ unit_vectors[split:].T >= min_cosine
    )
    return left, right + split


def _probe_keys_up_to_table(tile: pa.RecordBatch, n_probes: int) -> np.ndarray:
    """Return bucket keys indexed by vector, table and probe, up to the tile's hash table.

    Omitted probes get a per-vector sentinel that matches no other vector.
    """
    probe_indices = tile["probe_nos"].flatten().to_numpy()
    n_tables = probe_indices.max() // n_probes + 1
    keys = np.repeat(-1 - np.arange(len(tile))[:, None], n_tables * n_probes, axis=1)
    keys[parent_indices(get_offsets(tile["probes"])), probe_indices] = (
        tile["probes"].flatten().to_numpy()
    )
    return keys.reshape(len(tile), n_tables, n_probes)


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, probes: np.ndarray, bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs assigned to this bucket of the last table, to avoid double counting.

    A pair is assigned to the first table in which it collides and, within that table, to the
    matching home bucket with the smaller key.
    """
    *earlier_tables, current = probes.swapaxes(0, 1)
    for table in earlier_tables:
        collided = probes_home_bucket(table[left], table[right]) | probes_home_bucket(
            table[right], table[left]
        )
        left, right = left[~collided], right[~collided]
    no_bucket = np.iinfo(np.int64).max
    right_bucket = np.where(
        probes_home_bucket(current[left], current[right]), current[right, 0], no_bucket
    )
    left_bucket = np.where(
        probes_home_bucket(current[right], current[left]), current[left, 0], no_bucket
    )
    is_assigned = np.minimum(left_bucket, right_bucket) == bucket
    return left[is_assigned], right[is_assigned]


def _assign_components(
    vectors: DataFrame, distinct_vectors: DataFrame, links: DataFrame
) -> DataFrame:
    linked = (
        distinct_vectors.select("digest", "n_copies", F.col("vec_id").alias("node"))
        .join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "digest",
            (F.zeroifnull("n") + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
        .where(F.col("n_links") > 0)
    )
    return (
        vectors.join(materialize(linked), "digest", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
