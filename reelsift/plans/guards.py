"""What a job returns when its input gives it nothing to fit a model on."""

import functools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.tuning import NothingToLearn
from reelsift.sources.tables import create_local_df

log = logging.getLogger(__name__)


def handle_empty_training_set(schema: str) -> Callable:
    """Make a job that cannot fit its model warn, so that an empty day fails no schedule.

    It returns the rows that it named by ``awaiting_model``, with null in the other columns of
    ``schema``, or else no rows.
    """

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NothingToLearn as reason:
                log.warning("%s has no model: %s", job.__name__, reason)
                empty = create_local_df(spark, [], schema)
                if reason.unscored is None:
                    return empty
                return empty.unionByName(reason.unscored, allowMissingColumns=True)

        return guarded

    return decorate


@contextmanager
def awaiting_model(rows: DataFrame) -> Iterator[None]:
    """Name the rows that a job returns without predictions if the block has nothing to learn."""
    try:
        yield
    except NothingToLearn as reason:
        reason.unscored = rows
        raise
