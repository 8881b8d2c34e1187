"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.inputs import prepare_texts
from reelsift.operators.keyed import materialize_lookup
from reelsift.workspace import materialize, materialize_and_clean_up


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace characters from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    prefer_longest: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Map each document to the one to keep among those with the same normalized text.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored. The result has one row per
    id: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalized
    text. The smallest id is kept. With ``prefer_longest``, the document whose original text has
    the most code points is kept, and the smallest id breaks ties.

    Documents are grouped by the first ``hash_bytes`` of the digest. Only texts that share a hash
    are compared, using partial aggregation, so a group of any size shuffles two texts per task.
    Hash collisions are resolved by regrouping on the full text.

    Null texts are treated as empty, and long texts are not truncated. Null and duplicate ids are
    handled by ``inputs.deduplicate_by_id``. Empty input returns no rows.
    """
    content = normalize(F.col("text")).alias("content")
    length_sort_key = -F.length("text") if prefer_longest else F.lit(0)
    rank = F.struct(length_sort_key.alias("shortness"), "doc_id").alias("rank")

    def build() -> DataFrame:
        texts = prepare_texts(docs)
        digests = materialize(
            texts.select("doc_id", F.unhex(F.sha2(content, 256)).alias("digest"))
        )
        hashed = digests.withColumn("hash", F.substring("digest", 1, hash_bytes))
        duplicate_hashes = (
            hashed.groupBy("hash").count().where(F.col("count") > 1).select("hash")
        )
        candidate_ids = hashed.join(
            materialize(duplicate_hashes), "hash", "left_semi"
        ).select("doc_id", "hash")
        candidates = texts.join(materialize_lookup(candidate_ids), "doc_id").select(
            "hash", content, rank
        )
        return _add_duplicate_groups(hashed, candidates).select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    return materialize_and_clean_up(docs.sparkSession, build)


def _add_duplicate_groups(hashed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to documents that share a hash with another document."""
    group_aggs = F.min("rank").doc_id.alias("keep_id"), F.count("*").alias("group_size")
    has_collision = (F.min("content") != F.max("content")).alias("collides")
    groups = materialize(candidates.groupBy("hash").agg(*group_aggs, has_collision))
    by_hash = hashed.join(groups, "hash", "left")
    collisions = groups.where("collides")
    if collisions.isEmpty():
        return by_hash
    colliding_docs = materialize(candidates.join(collisions, "hash", "left_semi"))
    by_content = colliding_docs.join(
        materialize(colliding_docs.groupBy("content").agg(*group_aggs)), "content"
    )
    resolved = hashed.join(
        by_content.select("rank.doc_id", "keep_id", "group_size"), "doc_id"
    )
    return (
        by_hash.where(~F.col("collides").eqNullSafe(True))
        .drop("collides")
        .unionByName(resolved)
    )
