"""Test that CSV loads ingest each file exactly once across deliveries, reruns and crashes."""

import pytest

from reelsift.plans.ingest import csv_loads, sql
from tests.support.compare import assert_matches_sql, to_sorted_rows
from tests.support.crashes import crash_after_writing
from tests.support.tables import append_rows, read_rows

LOAD_CASES = {
    "ratings": (csv_loads.ratings_csv_load, sql.RATING_RECORDS),
    "movies": (csv_loads.movies_csv_merge, sql.MERGED_CATALOGUE),
    "tags": (csv_loads.tags_csv_load, sql.DELIVERED_TAG_LISTS),
}


@pytest.mark.parametrize("dataset", LOAD_CASES)
def test_out_of_order_files_are_loaded_exactly_once(spark, odd_dir, tmp_path, dataset):
    load, expected_sql = LOAD_CASES[dataset]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    csv_files = read_rows(odd_dir, "csv_exports")
    append_rows(data_dir, "movies", read_rows(odd_dir, "movies"))
    append_rows(data_dir, "csv_exports", csv_files[7:])
    with crash_after_writing(f"rejected/{dataset}"):
        load(spark, str(data_dir), str(output_dir))

    append_rows(data_dir, "csv_exports", csv_files[:7])
    assert_matches_sql(
        load(spark, str(data_dir), str(output_dir)), expected_sql, odd_dir
    )
    files_before_rerun = set(output_dir.rglob("*.parquet"))
    assert_matches_sql(
        load(spark, str(data_dir), str(output_dir)), expected_sql, odd_dir
    )
    assert set(output_dir.rglob("*.parquet")) == files_before_rerun


def test_invalid_records_are_quarantined_verbatim(spark, tmp_path):
    # The malformed records are synthetic test data.
    csv_text = 'Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n1,,,,2,t,b\nx,,,,2,t,"b\nc"\n3'
    append_rows(tmp_path, "csv_exports", [("q.csv", "questions", csv_text)])
    csv_loads.questions_csv_load(spark, str(tmp_path), str(tmp_path / "output"))
    rejected_df = spark.read.parquet(str(tmp_path / "output/rejected/questions")).drop(
        "batch"
    )
    assert to_sorted_rows(rejected_df) == [("q.csv", "3"), ("q.csv", 'x,,,,2,t,"b\nc"')]
