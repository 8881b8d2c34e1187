"""Test that neighbour search passes narrow rows to Python tasks, keeping Arrow batches small."""

import numpy as np
import pytest

from reelsift.plans.movies import neighborhood
from tests.support.settings import parallelism
from tests.support.tables import START_TIME, append_rows

JOBS = [
    neighborhood.item_cf_recommendations,
    neighborhood.item_cf_evidence,
    neighborhood.movie_neighbors_approx,
    neighborhood.movie_nearest_neighbors,
    neighborhood.item_cf_user_predictions,
    neighborhood.item_cf_job,
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("ratings")
    rng = np.random.default_rng(6)
    rows = rng.integers(1, [500, 400, 6], (3_000, 3)).tolist()
    append_rows(directory, "ratings", [(*row, START_TIME) for row in rows])
    append_rows(directory, "movies", [])
    return str(directory)


@pytest.mark.parametrize("job", JOBS)
def test_arrow_input_rows_average_under_one_kilobyte(spark, data_dir, job, monkeypatch):
    dataframe_cls = type(spark.range(0))
    n_rows, n_bytes = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        n_rows.add(len(batch))
        n_bytes.add(batch.nbytes)
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    with parallelism(spark, 1):
        assert job(spark, data_dir).collect()
    assert 0 < n_bytes.value < 1_000 * n_rows.value
