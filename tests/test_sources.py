"""Tests for input formats, stored tables and the shared checkpoint directory."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from reelsift.concurrency import map_concurrently
from reelsift.operators.tagging.tags import tag_counts
from reelsift.sources.files import exists
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import collect_bounded, create_local_df, read_table
from reelsift.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_and_clean_up,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import START_TIME


def test_read_table_reads_csv_files(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        f"userId,movieId,rating,timestamp\n5000000000,2,3.5,{START_TIME.timestamp():.0f}\n1,x,,\n"
    )
    (tmp_path / "questions.csv").write_text(
        "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n"
        '1,NA,2024-12-24T23:59:00Z,NA,7,"a ""q"",","<p>b\\</p>\n\nc"\n'
    )
    ratings = read_table(spark, str(tmp_path), "ratings")
    questions = read_table(spark, str(tmp_path), "questions")
    assert to_sorted_rows(ratings) == [
        (1, None, None, None),
        (5_000_000_000, 2, 3.5, START_TIME),
    ]
    assert to_sorted_rows(questions) == [
        (1, None, START_TIME, None, 7, 'a "q",', "<p>b\\</p>\n\nc")
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("movieId,note,RATING,user_id\n2,x,3.5,1\n")
    (tmp_path / "movies.csv").write_text("movieId,title\n2,Two\n")
    assert to_sorted_rows(read_table(spark, str(tmp_path), "ratings")) == [
        (1, 2, 3.5, None)
    ]
    with pytest.raises(ValueError, match="no column genres"):
        read_table(spark, str(tmp_path), "movies")


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "tags.csv").mkdir()
    (tmp_path / "tags.csv/a.csv").write_text("Id,Tag\n1,a\n")
    (tmp_path / "tags.csv/b.csv").write_text("Tag,Id\nb,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, str(tmp_path), "question_tags").collect()


def test_read_table_reads_raw_files_as_rows(spark, tmp_path):
    files = {
        "frames/7/12.jpg": b"\xff\xd8abc",
        "csv_exports/tags/monday.csv": "Id,Tag\n1,é".encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    frame = read_table(spark, str(tmp_path), "frames").first()
    assert (frame.frame_id, frame.camera_id, frame.payload) == (12, 7, b"\xff\xd8abc")
    exports = read_table(spark, str(tmp_path), "csv_exports")
    assert to_sorted_rows(exports) == [("monday.csv", "tags", "Id,Tag\n1,é")]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table movies"):
        read_table(spark, str(tmp_path), "movies")


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_outputs_are_never_overwritten(spark, tmp_path):
    writer = Outputs(spark, str(tmp_path))
    written_df = writer.table("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        writer.table("numbers", spark.range(9))
    assert written_df.count() == 3


def test_stored_table_merges_batches_idempotently_and_reads_rollups(spark, tmp_path):
    table = Outputs(spark, str(tmp_path)).stored(
        "counts", "tag string, n_rows bigint", tag_counts
    )
    assert (table.n_batches(), table.read().count()) == (0, 0)
    for batch_id in [*range(18), 17]:
        rows = [("a", 1), ("a", 1), ("b", batch_id)]
        writer = replace(table) if batch_id < 3 else table
        writer.write(batch_id, create_local_df(spark, rows, table.schema))
        if batch_id == 15:
            assert dict(table.read(before=15).collect())["a"] == 30

    assert table.n_batches() == 18
    assert dict(table.read().collect()) == {"a": 36, "b": sum(range(18))}
    assert dict(table.read(before=3).collect()) == {"a": 6, "b": 3}
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"0-15", "batch=16", "batch=17"}
    # Batches compacted into the rollup are deleted, except those written by other writers.
    remaining_batch_ids = {
        row.batch for row in spark.read.parquet(table.path).collect()
    }
    assert remaining_batch_ids == {0, 1, 2, 16, 17}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, materialize, [spark.range(3)])
    assert not any(exists(spark, file) for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    assert materialize_and_clean_up(spark, build_result).count() == 2
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
