"""Test that CSV files are classified and parsed by their headers. All records are synthetic."""

from reelsift.plans.ingest.csv_loads import tags_csv_load
from reelsift.plans.ingest.deliveries import csv_delivery_load_job
from reelsift.plans.ingest.profiling import csv_schema_inference
from reelsift.sources.loose_files import WHOLE_FILE_BYTES_SETTING
from reelsift.sources.tables import read_csv_pieces
from tests.support.compare import to_sorted_rows
from tests.support.settings import spark_settings
from tests.support.tables import read_rows

CSV_FILES = {
    "a.csv": "RATING,note,movieid,userId\r\n4.5,x,2,9\r\n,,,\r\n\r\ngood,x,2,1\r\n1,x,2\r\n3,,5,-4",
    "b.csv": '\nTag,"Body",Title,Score,Id\nt,"two\nlines, ""quoted""",,+7,3\n',
    "c.csv": "genres,title,movieId\n",
    "d.csv": "userId,movieId,stars\n1,2,3\n",
    "e.csv": "Tag,Id\nx, 1\nx,99999999999999999999\nx,6\n",
}


def test_splitting_large_file_preserves_records(spark, tmp_path, many_slices):
    tags = ["é", '"two\r\n\nlines, ""quoted"""', "lone\rreturn", "too,many\n"]
    records = "".join(f"{n},{tags[n % 4]}\r\n" for n in range(5_000))
    tags_dir = tmp_path / "csv_exports" / "tags"
    tags_dir.mkdir(parents=True)
    (tags_dir / "a b+c.csv").write_bytes(
        f'\r\n\nId,Tag\r\n{records}7,"open\n8,x'.encode()
    )
    (tags_dir / "small.csv").write_text("Id,Tag\n1,a\n")
    jobs = (csv_delivery_load_job, csv_schema_inference, tags_csv_load)
    unsplit_results = [to_sorted_rows(job(spark, str(tmp_path))) for job in jobs]
    settings = {
        WHOLE_FILE_BYTES_SETTING: "1000",
        "spark.sql.files.maxPartitionBytes": "20000",
    }
    with spark_settings(spark, settings):
        splits_df = read_csv_pieces(spark, str(tmp_path)).select(
            "file_name", "piece_no"
        )
        assert to_sorted_rows(splits_df) == [
            *(("a b+c.csv", n) for n in range(3)),
            ("small.csv", 0),
        ]
        assert [
            to_sorted_rows(job(spark, str(tmp_path))) for job in jobs
        ] == unsplit_results


def test_loads_directory_with_mixed_schemas(spark, tmp_path):
    (tmp_path / "csv_exports").mkdir()
    for file_name, content in CSV_FILES.items():
        (tmp_path / "csv_exports" / file_name).write_bytes(content.encode())
    output_dir = tmp_path / "output"
    assert to_sorted_rows(
        csv_delivery_load_job(spark, str(tmp_path), str(output_dir))
    ) == [
        ("a.csv", "ratings", 3, 2, -4, 9),
        ("b.csv", "questions", 1, 0, 3, 3),
        ("c.csv", "movies", 0, 0, None, None),
        ("d.csv", "unknown", 0, 1, None, None),
        ("e.csv", "tags", 1, 2, 6, 6),
    ]
    assert to_sorted_rows(read_rows(output_dir, "ratings")) == [
        (None, None, None),
        (-4, 5, 3),
        (9, 2, 4.5),
    ]
    assert to_sorted_rows(read_rows(output_dir, "questions")) == [
        (3, 7, None, 'two\nlines, "quoted"')
    ]
    assert to_sorted_rows(read_rows(output_dir, "unrecognized")) == [
        ("d.csv", "ratings", ["rating"])
    ]
    rejected = to_sorted_rows(read_rows(output_dir, "rejected"))
    assert len(rejected) == 5 and ("a.csv", "good,x,2,1") in rejected
