"""Run corpus pipeline stages with checkpoints so that an interrupted run can resume."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.inputs import read_corpus_table
from reelsift.sources.outputs import Outputs

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def record_or_verify_inputs(
    writer: Outputs, data_dir: str, tables: Sequence[str]
) -> None:
    """Record the tables' files in ``inputs``; raise if the output was built from different files.

    Files are compared by path, size and modification time, so no data columns are read.
    """
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    metadata_dfs = (
        read_corpus_table(writer.spark, data_dir, name).select(metadata_cols)
        for name in tables
    )
    files_df = reduce(DataFrame.union, metadata_dfs).distinct()
    recorded_df = writer.table_once("inputs", lambda: files_df)
    if (
        not files_df.union(recorded_df)
        .groupBy(files_df.columns)
        .count()
        .where("count = 1")
        .isEmpty()
    ):
        raise ValueError(
            f"{writer.folder} was filled from other input files; name a new folder"
        )


def run_stages(
    writer: Outputs, data_dir: str, stages: Sequence[Stage]
) -> dict[str, DataFrame]:
    """Return ``documents`` and each stage's output by name, reusing any persisted outputs."""
    docs_df = read_corpus_table(writer.spark, data_dir, "documents")
    results = {"documents": docs_df}
    for name, stage in stages:
        docs_df = writer.table_once(
            name, partial(stage, writer.spark, docs_df, data_dir)
        )
        results[name] = docs_df
    return results


def build_funnel_report(results: dict[str, DataFrame]) -> DataFrame:
    """Count the distinct document ids remaining (``n_documents``) per ``stage_no`` and ``stage``."""
    count_dfs = (
        df.agg(F.lit(stage_no), F.lit(name), F.count_distinct("doc_id"))
        for stage_no, (name, df) in enumerate(results.items())
    )
    return reduce(DataFrame.union, count_dfs).toDF("stage_no", "stage", "n_documents")
