"""Reference (user, movie) ratings and train/test split for the medium dataset, computed without Spark."""

import pytest

from tests.support.tables import hash_bucket, read_rows


@pytest.fixture(scope="session")
def pairs(medium_dir):
    ratings = (
        read_rows(medium_dir, "ratings")
        .drop_columns("rated_at")
        .drop_null()
        .to_pandas()
    )
    pairs = ratings.groupby(["user_id", "movie_id"], as_index=False)["rating"].max()
    return pairs.assign(
        trains=[
            hash_bucket(123, *ids) < 80 for ids in zip(pairs.user_id, pairs.movie_id)
        ]
    )
