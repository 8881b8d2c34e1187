"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns, regardless of their names. Null texts are treated as empty, long texts are not truncated,
and empty input produces empty output. The quality stage scores every row; later stages drop rows
with a null id and deduplicate by id, as described in ``inputs.deduplicate_by_id``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.exact_dedup import find_exact_duplicates, without_white_space
from reelsift.llm.inputs import (
    deduplicate_by_id,
    read_corpus_table,
    read_trusted_doc_ids,
)
from reelsift.llm.near_dedup import find_near_duplicates
from reelsift.llm.packing import pack_documents, build_padded_sequences
from reelsift.llm.quality import MIN_SCORE, fit_quality_model
from reelsift.llm.queries import SEPARATOR_ID, TOKENIZER_FILE
from reelsift.llm.stages import build_funnel_report, record_or_verify_inputs, run_stages
from reelsift.llm.vocabulary import read_tokenizer, resolve_tokenizer_path
from reelsift.operators.keyed import materialize_lookup
from reelsift.session import build_session
from reelsift.sources.outputs import Outputs
from reelsift.workspace import materialize, materialize_and_clean_up

PADDING_ID = 0


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without trusted labels, keep all rows."""
    model = fit_quality_model(docs, read_trusted_doc_ids(spark, sf_dir))
    return docs.where(model.score("text") >= MIN_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    docs = deduplicate_by_id(docs)
    return _filter_kept_docs(
        docs, find_exact_duplicates(docs, without_white_space, prefer_longest=True)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by 80% five-word shingle overlap."""
    docs = deduplicate_by_id(docs)
    return _filter_kept_docs(docs, find_near_duplicates(docs, threshold_percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments packed into 2,048-token sequences, with token ids and their checksum."""
    segments = pack_documents(
        docs, read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE)), SEPARATOR_ID
    )
    return segments.withColumn("ids_crc32", F.crc32("token_bytes"))


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, materializing each in the shared directory."""

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        *filter_stages, (_, last_stage) = PIPELINE_STAGES
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, apply_stages)


def build_corpus(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output, the padded ``sequences`` and the ``funnel``; return the funnel.

    Each table is written atomically. After a failure, rerunning with the same directories resumes
    from the first missing table, and fails if the input files have changed in the meantime.
    """
    outputs = Outputs(spark, output_dir)
    record_or_verify_inputs(outputs, data_dir, ["documents", "labels"])
    results = run_stages(outputs, data_dir, PIPELINE_STAGES)
    outputs.table_once(
        "sequences", lambda: build_padded_sequences(results["packing"], PADDING_ID)
    )
    return outputs.table_once("funnel", lambda: build_funnel_report(results)).orderBy(
        "stage_no"
    )


def _filter_kept_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    duplicate_ids = materialize_lookup(
        dedup_results.where(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="where to write, or a run to resume"
    )
    options = parser.parse_args()
    build_corpus(build_session("corpus pipeline"), options.input, options.output).show()
