"""Byte-level BPE encoding and decoding of DataFrame columns. Neither needs a shuffle."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.batches import (
    binary_array,
    get_data_bytes,
    chunked_udf,
    list_array,
    get_offsets,
)
from reelsift.llm.inputs import sanitize_text
from reelsift.llm.merging import BpeEncoder
from reelsift.llm.pretokenizer import build_pretokenizer
from reelsift.llm.vocabulary import Vocabulary


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize the ``text`` column without truncation or special tokens.

    All rows are kept, including duplicates, and two columns are added or replaced: ``token_ids``
    and ``token_offsets``, the UTF-8 byte offset at which each token starts. The offsets map any
    token span back to the source text. Null or empty texts have no tokens. There is no length
    limit on texts or on unbroken character runs, and empty input produces empty output.

    ``round_trip`` also adds the ``decoded`` column, as ``decode_tokens`` would, without needing a
    second Python worker per task.
    """
    encoder = BpeEncoder(vocabulary, build_pretokenizer())
    decode = _make_decoder(vocabulary)
    token_lengths = np.array([len(token) for token in vocabulary.tokens], np.int32)
    output_types = {"token_ids": "array<int>", "token_offsets": "array<int>"}
    output_types |= {"decoded": "binary"} if round_trip else {}

    def encode(texts: pa.Array) -> pa.Array:
        ids, list_offsets = encoder.encode(texts)
        lengths = token_lengths[ids]
        text_starts = np.repeat(
            get_offsets(texts)[:-1].astype(np.int32), np.diff(list_offsets)
        )
        token_starts = np.cumsum(lengths, dtype=np.int32) - lengths - text_starts
        columns = [
            list_array(ids, list_offsets),
            list_array(token_starts, list_offsets),
        ]
        columns += [decode(columns[0])] if round_trip else []
        return pa.StructArray.from_arrays(columns, list(output_types))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded = docs.withColumn(
        "token_ids", chunked_udf(encode, schema)(sanitize_text("text"))
    )
    return encoded.withColumns(
        {name: F.col("token_ids")[name] for name in output_types}
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it exists.

    The output is binary because a token span may start or end inside a multi-byte character. All
    rows are kept. A null array is treated as empty, and a null or unknown id decodes to U+FFFD.
    """
    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return df.withColumn(
        "decoded", chunked_udf(_make_decoder(vocabulary), "binary")(ids)
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    unknown_id = len(vocabulary.tokens)
    tokens = pa.array([*vocabulary.tokens, "\ufffd".encode()], pa.binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(np.minimum(ids.view(np.uint32), unknown_id))
        return binary_array(
            get_data_bytes(token_bytes), get_offsets(token_bytes)[get_offsets(id_lists)]
        )

    return decode
