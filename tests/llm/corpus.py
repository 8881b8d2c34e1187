"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.sources.tables import create_local_df
from tests.support.tables import append_rows

_SYLLABLES = "an be co di el fa gu hi jo ka lu me no pi ré su ta vo".split()
# Names of the operators' output and intermediate columns.
_CLASHING_COLUMNS = """block_probability chosen component_id content count decoded digest hash home host
    keep_id kept length lines log_ratio n_chars n_rows n_shingles offset part path predicted rank
    removed rule score shard speaker start text token_ids token_offsets turns verdict""".split()


def random_words(seed: object, n: int) -> list[str]:
    """Generate `n` random words. Different seeds are unlikely to produce the same sequence."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_prose(seed: object, n_sentences: int) -> str:
    """Generate sentences of 3 to 20 words, each followed by a space or a newline."""
    rng = random.Random(str(seed))
    sentences = (
        " ".join(random_words((seed, n), rng.randint(3, 20)))
        for n in range(n_sentences)
    )
    return "".join(
        f"{text.capitalize()}.{rng.choice('   ' + chr(10))}" for text in sentences
    )


LONG_TEXT = random_prose("long", 9_000)
# Null, empty, blank and long texts; a duplicate row, a duplicate ID, a duplicate text and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    *[(5, random_prose(5, 9))] * 2,
    (6, "b, the later text"),
    (6, "a, the earlier text"),
    (-7, random_prose(5, 9)),
    (None, random_prose(8, 9)),
]
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return create_local_df(spark, list(rows), "doc_id bigint, text string")


def write_documents(data_dir: Path, texts: Iterable[str | None]) -> str:
    """Write the texts to the documents table with random IDs and return the data directory."""
    texts = list(texts)
    doc_ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    append_rows(data_dir, "documents", pa.table({"doc_id": doc_ids, "text": texts}))
    return str(data_dir)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns(
        {name: F.lit("x") for name in _CLASHING_COLUMNS if name not in df.columns}
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
