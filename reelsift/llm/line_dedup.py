"""Corpus-wide deduplication of repeated line sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.inputs import prepare_texts
from reelsift.workspace import materialize, materialize_and_clean_up

_WHITESPACE_CHARS = " \t\r\v\f"


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each window of consecutive lines.

    Lines are split on LF and trimmed before comparison. Blank lines do not count towards a window
    and are removed only when inside a removed one. Occurrences are ordered by id, then by line
    number, so repeats within a document are also removed. Windows overlap; a line is removed if
    any duplicate occurrence covers it.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored. The result has one row per
    id: ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_removed_lines``, and
    ``removed``, the merged spans of zero-based line numbers with an exclusive ``end``.

    A null text is treated as one empty line. Texts shorter than a window are unchanged, and long
    texts are not truncated. Null and duplicate ids are handled by ``inputs.deduplicate_by_id``.
    Empty input returns no rows.
    """
    texts = prepare_texts(docs)
    spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_spans(texts, window_lines)
    )
    doc_lines = texts.join(spans, "doc_id", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_slices = F.zip_with(
        F.array_prepend("removed.end", 0),
        F.array_append("removed.start", F.size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    return doc_lines.withColumn("remaining", F.flatten(retained_slices)).select(
        "doc_id",
        F.array_join("remaining", "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("remaining")).cast("bigint").alias("n_removed_lines"),
        "removed",
    )


def _find_repeated_spans(texts: DataFrame, window_lines: int) -> DataFrame:
    windows = materialize(_hash_line_windows(texts, window_lines))
    position = F.struct("doc_id", "start")
    by_hash = windows.groupBy("high", "low")
    first_occurrences = by_hash.agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    repeated = materialize(first_occurrences.where(F.col("n") > 1).drop("n"))
    duplicates = windows.join(repeated, ["high", "low"]).where(
        position != F.col("first")
    )

    window_spec = Window.partitionBy("doc_id").orderBy("start")
    opens_span = F.col("start") > F.lag("end", default=-1).over(window_spec)
    return (
        duplicates.withColumn("opens_span", opens_span)
        .withColumn("span_no", F.count_if("opens_span").over(window_spec))
        .groupBy("doc_id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's line span and the ``high`` and ``low`` halves of its 128-bit hash."""

    def to_line_entry(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("no"), F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("line")
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), to_line_entry),
        lambda entry: entry.line != "",
    )
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    step_cols = [f"step_{step}" for step in range(window_lines)]
    shifted = [
        F.slice("lines", step + 1, n_windows).alias(name)
        for step, name in enumerate(step_cols)
    ]
    contents = [F.col(name).line for name in step_cols]
    return (
        texts.select("doc_id", lines.alias("lines"))
        .select("doc_id", F.inline(F.arrays_zip(*shifted)))
        .select(
            "doc_id",
            F.col(step_cols[0]).no.alias("start"),
            (F.col(step_cols[-1]).no + 1).alias("end"),
            F.xxhash64(F.lit(0), *contents).alias("high"),
            F.xxhash64(F.lit(1), *contents).alias("low"),
        )
    )
