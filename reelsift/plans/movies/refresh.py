"""Incremental refresh of the stored neighbour table as new ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.movies.neighbors import nearest_neighbors, refresh_neighbors
from reelsift.operators.movies.ratings import PAIR_KEYS, rating_pairs
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_table
from reelsift.workspace import materialize

_PAIRS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
_NEIGHBORS_SCHEMA = (
    "movie_id bigint, rank_no int, neighbor_id bigint, similarity double, version int"
)


class NeighborStore:
    """Versioned store of user-movie pairs and movie neighbours. Updates write only changed rows."""

    def __init__(self, outputs: Outputs):
        self._pairs = outputs.stored("pairs", _PAIRS_SCHEMA, rating_pairs)
        self._neighbors = outputs.stored(
            "neighbors", _NEIGHBORS_SCHEMA, _get_latest_versions
        )

    def n_versions(self) -> int:
        """Return the number of updates that have changed the store."""
        return self._neighbors.n_batches()

    def neighbors(self) -> DataFrame:
        """Return a snapshot of the current neighbour table, unaffected by later updates."""
        return self._neighbors.read().drop("version")

    def add_ratings(self, ratings: DataFrame) -> None:
        """Upsert raw ratings, keeping the highest per pair. Replaying ratings is a no-op."""
        self._catch_up()
        version = self.n_versions()
        changed_pairs = rating_pairs(ratings)
        if version > 0:
            stored_pairs = self._pairs.read().withColumnRenamed("rating", "stored")
            changed_pairs = changed_pairs.join(stored_pairs, PAIR_KEYS, "left").where(
                "stored IS NULL OR rating > stored"
            )
            if changed_pairs.isEmpty():
                return
        self._pairs.write(version, changed_pairs)
        self._catch_up()

    def _catch_up(self) -> None:
        """Update neighbours for any pending batch of pairs, including after an interrupted run."""
        version = self.n_versions()
        if version == self._pairs.n_batches():
            return
        if version == 0:
            changed_neighbors = nearest_neighbors(self._pairs.read())
        else:
            old_neighbors = self.neighbors()
            pairs = self._pairs.read()
            changed_pairs = self._pairs.read_batch(version)
            new_neighbors = refresh_neighbors(
                old_neighbors, materialize(pairs), changed_pairs
            )
            changed_neighbors = new_neighbors.join(
                old_neighbors, old_neighbors.columns, "left_anti"
            )
        self._neighbors.write(
            version, changed_neighbors.withColumn("version", F.lit(version))
        )


def movie_neighbors_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2024-12-01T00:00:00Z",
) -> DataFrame:
    """Incrementally refresh the stored neighbour table from all ratings and flag new entries.

    The first run in an output directory builds the table from ratings dated before ``since`` or
    with a null timestamp, and saves it as ``old_neighbors``, the baseline for ``is_new``. Every
    run then merges any ratings not yet reflected in the table, including late-arriving ones.
    """
    outputs = Outputs(spark, output_dir)
    store = NeighborStore(outputs)
    ratings = read_table(spark, data_dir, "ratings")
    if store.n_versions() == 0:
        is_before_cutoff = F.col("rated_at") < F.lit(since).cast("timestamp")
        store.add_ratings(ratings.where(F.col("rated_at").isNull() | is_before_cutoff))
    baseline_table = outputs.stored(
        "old_neighbors", "movie_id bigint, neighbor_id bigint"
    )
    baseline = baseline_table.write(0, store.neighbors()).withColumn(
        "is_new", F.lit(False)
    )
    store.add_ratings(ratings)

    neighbors = store.neighbors()
    flagged = neighbors.join(baseline, ["movie_id", "neighbor_id"], "left").fillna(
        {"is_new": True}
    )
    return flagged.select(*neighbors.columns, "is_new")


def _get_latest_versions(neighbors: DataFrame) -> DataFrame:
    return neighbors.groupBy("movie_id", "rank_no").agg(
        F.max_by("neighbor_id", "version").alias("neighbor_id"),
        F.max_by("similarity", "version").alias("similarity"),
        F.max("version").alias("version"),
    )
