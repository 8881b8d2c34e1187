"""Count tags and select the frequent ones as class labels.

Tags are compared exactly, without normalisation. The base table is ``uses``, with columns
``question_id``, ``tag`` and ``n_rows``, where duplicate assignments are aggregated into one row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.operators.keyed import deduplicate_by_key
from reelsift.operators.ordered import with_row_number
from reelsift.sources.tables import collect_bounded
from reelsift.workspace import materialize

SCORE_THRESHOLD = 5
MIN_FREQUENT_COUNT = 800
MIN_FREQUENT_PERCENT = 1
N_TOP_TAGS = 1_000
HISTOGRAM_BINS = 50


@dataclass(frozen=True)
class Labelling:
    """The ``frequent`` tags with their ``n_rows``, and their ``uses`` on high-score questions."""

    frequent: DataFrame
    uses: DataFrame

    def numbered(self) -> DataFrame:
        """Return the frequent tags with a zero-based ``label_index`` in code-point order."""
        indexed_df = with_row_number(self.frequent, [], ["tag"], "label_index")
        return indexed_df.withColumn("label_index", F.col("label_index").cast("int"))

    def label_table(self) -> DataFrame:
        """Return the indexed tags with a one-based ``rank_no`` by descending count."""
        ranked_df = with_row_number(
            self.numbered(), [], [F.desc("n_rows"), "tag"], "rank_no", start=1
        )
        return ranked_df.select(
            "tag", "n_rows", F.col("rank_no").cast("int"), "label_index"
        )

    def examples(self, questions: DataFrame, all_tags: bool = False) -> DataFrame:
        """Return ``question_id``, ``title``, ``body`` and ``true_tags`` per labelled question.

        ``true_tags`` holds its first frequent tag in code-point order, or all with ``all_tags``.
        """
        tags = (
            F.sort_array(F.collect_list("tag")) if all_tags else F.array(F.min("tag"))
        )
        labels = self.uses.groupBy("question_id").agg(tags.alias("true_tags"))
        return distinct_question_texts(filter_high_score(questions)).join(
            labels, "question_id"
        )


def filter_high_score(questions: DataFrame) -> DataFrame:
    """Keep questions scoring above ``SCORE_THRESHOLD``, as a proxy for question quality."""
    return questions.where(F.col("score") > SCORE_THRESHOLD)


def distinct_question_texts(questions: DataFrame) -> DataFrame:
    """Return ``question_id``, ``title`` and ``body``, deduplicated by ``question_id``."""
    return deduplicate_by_key(
        questions.select("question_id", "title", "body"), "question_id"
    )


def count_tag_uses(question_tags: DataFrame) -> DataFrame:
    """Count the rows per question and tag."""
    return question_tags.groupBy("question_id", "tag").agg(F.count("*").alias("n_rows"))


def high_score_tag_uses(questions: DataFrame, question_tags: DataFrame) -> DataFrame:
    """Count the rows per question and non-null tag, for high-score questions only."""
    uses = count_tag_uses(question_tags.where(F.col("tag").isNotNull()))
    question_ids = filter_high_score(questions).select("question_id").distinct()
    return uses.join(question_ids, "question_id", "left_semi")


def build_tag_lists(uses: DataFrame) -> DataFrame:
    """Return each question's ``n_records`` and sorted non-null ``tags``, including duplicates."""
    tag_structs = F.collect_list(
        F.when(F.col("tag").isNotNull(), F.struct("tag", "n_rows"))
    )
    repeated_tags = F.transform(
        F.sort_array(tag_structs),
        lambda x: F.array_repeat(x["tag"], x["n_rows"].cast("int")),
    )
    return uses.groupBy("question_id").agg(
        F.sum("n_rows").alias("n_records"), F.flatten(repeated_tags).alias("tags")
    )


def tag_counts(uses: DataFrame) -> DataFrame:
    """Sum ``n_rows`` per ``tag``."""
    return uses.groupBy("tag").agg(F.sum("n_rows").alias("n_rows"))


def flag_frequent_tags(
    counts: DataFrame,
    min_count: int = MIN_FREQUENT_COUNT,
    min_percent: int = MIN_FREQUENT_PERCENT,
) -> DataFrame:
    """Add ``is_frequent``: whether a tag has at least ``min_count`` or ``min_percent`` of rows."""
    n_rows = F.col("n_rows")
    total = counts.agg(F.sum("n_rows")).scalar()
    is_frequent = (n_rows >= min_count) | (n_rows * 100 >= total * min_percent)
    return counts.withColumn("is_frequent", is_frequent)


def select_labels(
    questions: DataFrame, question_tags: DataFrame, min_count: int = MIN_FREQUENT_COUNT
) -> Labelling:
    """Select the tags that are frequent on high-score questions as the class labels."""
    uses = materialize(high_score_tag_uses(questions, question_tags))
    flagged_df = flag_frequent_tags(tag_counts(uses), min_count)
    frequent_df = materialize(flagged_df.where("is_frequent").drop("is_frequent"))
    return Labelling(
        frequent_df, uses.join(frequent_df.select("tag"), "tag", "left_semi")
    )


def collect_labels(tags: DataFrame, limit: int) -> list[str]:
    """Collect the tags in code-point order, raising if they exceed the model's label ``limit``."""
    rows = collect_bounded(tags, limit, "labels; a higher min_tag_count makes fewer")
    return sorted(row.tag for row in rows)


def most_frequent_tags(counts: DataFrame, n: int = N_TOP_TAGS) -> DataFrame:
    """Return the top ``n`` tags by count with ``rank_no``, breaking ties in code-point order."""
    top_df = counts.orderBy(F.desc("n_rows"), "tag").limit(n)
    sorted_tags = F.sort_array(
        F.collect_list(F.struct(-F.col("n_rows"), "tag", "n_rows"))
    )
    ranked_df = top_df.agg(sorted_tags.alias("tags")).select(F.posexplode("tags"))
    return ranked_df.select(
        "col.tag", "col.n_rows", (F.col("pos") + 1).alias("rank_no")
    )


def count_histogram(counts: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return ``n_tags`` per equal-width bin from the min to the max count, including empty bins.

    The maximum falls in the last bin. If all counts are equal, there is a single bin.
    """
    frequencies = materialize(
        counts.groupBy("n_rows").agg(F.count("*").alias("n_tags"))
    )
    min_count, max_count = (
        frequencies.agg(F.min("n_rows"), F.max("n_rows")).fillna(0).first()
    )
    span = max_count - min_count
    n_output_bins = n_bins if span else min(max_count, 1)

    raw_bin_no = F.expr(f"(n_rows - {min_count}) * {n_bins} div {max(span, 1)}")
    bin_no = F.least(raw_bin_no, F.lit(n_bins - 1)).alias("bin_no")
    nonempty_bins = frequencies.groupBy(bin_no).agg(F.sum("n_tags").alias("n_tags"))
    bins = (
        counts.sparkSession.range(n_output_bins)
        .toDF("bin_no")
        .join(nonempty_bins, "bin_no", "left")
    )
    return bins.select(
        F.col("bin_no").cast("int"),
        (min_count + F.col("bin_no") * span / n_bins).alias("lower_edge"),
        (min_count + (F.col("bin_no") + 1) * span / n_bins).alias("upper_edge"),
        F.zeroifnull("n_tags").alias("n_tags"),
    )
