"""Test that the CLI runs any job given an input and an output directory."""

import pytest

from reelsift.cli import discover_jobs, main
from tests.support.tables import hash_bucket, read_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_query_result_is_written_under_query_name(spark, small_dir, tmp_path):
    main(["ratings_with_movies", "--input", small_dir, "--output", str(tmp_path)])
    assert len(read_rows(tmp_path, "ratings_with_movies")) == len(
        read_rows(small_dir, "ratings")
    )


def test_job_runs_on_sampled_csv_input(spark, tmp_path):
    pairs = [(user_id, movie_id) for user_id in range(40) for movie_id in range(30)]
    lines = [
        f"{user_id},{movie_id},{1 + user_id * movie_id % 5},0"
        for user_id, movie_id in pairs
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["userId,movieId,rating,timestamp", *lines])
    )
    main(
        [
            "item_cf_job",
            f"--input={tmp_path}",
            f"--output={tmp_path}/out",
            "--sample-percent=20",
        ]
    )

    held_out = [
        pair
        for pair in pairs
        if hash_bucket(42, *pair) < 20 and hash_bucket(123, *pair) >= 80
    ]
    assert sum(
        read_rows(tmp_path / "out", "predictions")["n_pairs"].to_pylist()
    ) == len(held_out)
    assert read_rows(tmp_path / "out", "errors")["rmse"][0].as_py() > 0
