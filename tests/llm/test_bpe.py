"""Tests for pre-tokenization, BPE encoding against reference libraries, and decoding."""

import hashlib
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import merging
from reelsift.llm.bpe import decode_tokens, encode_texts
from reelsift.llm.pretokenizer import BLANK, LETTER, NUMBER, build_pretokenizer
from reelsift.llm.queries import token_round_trips
from reelsift.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support.tables import read_rows

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'' \n\tstrevmldS1½é中!.\u00a0\x1c\x00😀"


def tiktoken_encoder(tokens, pattern=PRETOKENIZE_PATTERN):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1))
def test_pretokenizer_matches_regex(texts):
    data = "".join(texts).encode()
    starts = build_pretokenizer().slice_starts(pa.array(texts)).tolist()
    pretokens = [
        data[start:end].decode() for start, end in zip(starts, [*starts[1:], len(data)])
    ]
    assert pretokens == [
        match for text in texts for match in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    matched = bytes(
        tiktoken_encoder([bytes([b]) for b in range(256)], pattern)(all_chars)
    )
    (actual,) = (build_pretokenizer().classes == kind).nonzero()
    assert actual.tolist() == list(map(ord, matched.decode()))


def test_token_ids_match_reference_libraries_with_small_cache(
    ranks, vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_CACHED_SLICES", 50)
    rng = random.Random(6)
    repeated_texts = [
        unit * n
        for unit in ("a", "the", " ", "é", "=", "7")
        for n in (2, 15, 47, 48, 49, 999)
    ]
    random_chars = [
        rng.choices(alphabet, k=n)
        for alphabet in (EDGE_CASE_CHARS, "etaoin")
        for n in range(120)
    ]
    texts = [*repeated_texts, *map("".join, random_chars), "<|endoftext|>"]
    for vocab, reference_encode in (
        (ranks, tiktoken_encoder(ranks.tokens)),
        (vocabulary, library_ids),
    ):
        encoder = merging.BpeEncoder(vocab, build_pretokenizer())
        for batch in (texts[::2], [""], texts[:5], texts[:5], texts):
            ids, offsets = encoder.encode(pa.array(batch))
            actual = [
                ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
            ]
            assert actual == list(map(reference_encode, batch))


def test_round_trip_digests_match_tiktoken(spark, small_dir, ranks):
    encode = tiktoken_encoder(ranks.tokens)
    expected = []
    for doc in read_rows(small_dir, "documents").to_pylist():
        ids = encode(doc["text"])
        texts = " ".join(map(str, ids)), doc["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(token_round_trips(spark, small_dir).collect()) == sorted(expected)


def test_edge_cases_round_trip_with_correct_token_offsets(odd_docs, no_docs, ranks):
    rows = decode_tokens(encode_texts(odd_docs.coalesce(1), ranks), ranks).collect()
    assert [bytes(row.decoded).decode() for row in rows] == [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    for row in rows:
        spans = zip(row.token_offsets, [*row.token_offsets[1:], None])
        assert [row.decoded[start:end] for start, end in spans] == [
            ranks.tokens[i] for i in row.token_ids
        ]
    assert decode_tokens(encode_texts(no_docs, ranks), ranks).collect() == []


def test_unknown_ids_decode_as_replacement_characters(spark, ranks):
    df = create_local_df(
        spark, [(None,), ([0, -1, None, 10**6],)], "token_ids array<int>"
    )
    decoded = [
        bytes(row.decoded).decode() for row in decode_tokens(df, ranks).collect()
    ]
    assert decoded == ["", "!\ufffd\ufffd\ufffd"]
