"""Tests for rendering conversations with each speaker as the assistant. All dialogue is synthetic."""

import re
from collections import Counter

from reelsift.llm import sql
from reelsift.llm.chat import render_perspectives
from reelsift.llm.queries import chat_perspectives
from reelsift.sources.tables import create_local_df
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from tests.support.compare import assert_matches_sql
from tests.support.tables import append_rows


def run_rotate_perspectives(spark, rows, **options):
    turns_df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return sorted(
        render_perspectives(with_clashing_columns(turns_df), **options).collect()
    )


def loss_span_texts(example) -> list[str]:
    return [
        example.text[start:end].removesuffix("<|im_end|>")
        for start, end in example.loss_spans
    ]


def test_renders_one_example_per_participant(spark):
    messages = [
        ("system", "Be brief."),
        ("ann", "Hi 😀"),
        ("bo", "Hello"),
        ("cy", "Yo"),
        ("ann", "Bye"),
    ]
    ann, bo, cy = run_rotate_perspectives(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert bo.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    assert [bo.text[start:end] for start, end in bo.loss_spans] == ["Hello<|im_end|>"]
    assert (loss_span_texts(ann), loss_span_texts(cy)) == (["Hi 😀", "Bye"], ["Yo"])


def test_matches_reference_sql_without_python_udfs(spark, medium_dir, capsys):
    result_df = chat_perspectives(spark, medium_dir)
    assert_matches_sql(result_df, sql.CHAT_PERSPECTIVES, medium_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_splits_long_and_tied_conversations_without_dropping_turns(spark):
    rows = [
        (n % 2, n if n % 2 else 0, f"speaker{n % 7}", f"text {n}") for n in range(600)
    ]
    examples = run_rotate_perspectives(spark, rows, segment_turns=20)
    assert max(example.n_turns for example in examples) <= 40
    loss_text_counts = Counter(
        text for example in examples for text in loss_span_texts(example)
    )
    assert loss_text_counts == Counter(text for *_, text in rows)


def test_tied_turn_in_full_segment_overflows_into_next_segment(spark, tmp_path):
    rows = [(1, 0, "system", "Be brief."), (1, 5, "cy", "tied")]
    rows += [(1, n, "ann" if n % 2 else "bo", f"text {n}") for n in range(1, 1_024)]
    examples = run_rotate_perspectives(spark, rows)
    assert [
        (row.first_turn, row.part, row.speaker, row.n_turns) for row in examples
    ] == [
        (1_024 * part, part, speaker, n_turns)
        for part, n_turns in enumerate([1_024, 1])
        for speaker in ("ann", "bo", "cy")
    ]
    append_rows(tmp_path, "conversations", rows)
    data_dir = str(tmp_path)
    assert_matches_sql(
        chat_perspectives(spark, data_dir), sql.CHAT_PERSPECTIVES, data_dir
    )


def test_segments_concatenate_to_full_conversation_per_speaker(spark, many_slices):
    rows = [
        (1, None, "system", "Be brief."),
        (1, 1, "early", "Hi"),
        (1, 10**12, "late", "Bye"),
    ]
    rows += [(1, 7 * (n // 15), f"speaker{n % 3}", f"text {n}") for n in range(45)] * 2
    rows += [
        (2, 5, "ann", "far"),
        (2, 5_000, "bo", "apart"),
        *[(3, 0, "ann", "again")] * 20,
    ]
    split_rows = run_rotate_perspectives(spark, rows, segment_turns=10)
    full_rows = run_rotate_perspectives(spark, rows)
    assert [full.n_turns for full in full_rows] == [48] * 5 + [2, 2, 1]
    for full in full_rows:
        segments = [
            row
            for row in split_rows
            if (row.conv_id, row.speaker) == (full.conv_id, full.speaker)
        ]
        assert "".join(row.text for row in segments) == full.text
        assert [
            text for row in segments for text in loss_span_texts(row)
        ] == loss_span_texts(full)
        assert max(row.n_turns for row in segments) <= 10


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "a", None),
        *[(1, 1, "a", "twice")] * 2,
        (1, 1, "a", "tied <|im_end|>"),
        (1, 2, None, "who?"),
        (1, 3, "a", LONG_TEXT),
        (2, 0, "system", "alone"),
        (None, 0, "a", "lost"),
    ]
    (example,) = run_rotate_perspectives(spark, rows)
    assert loss_span_texts(example) == ["", "tied <\\|im_end|>", "twice", LONG_TEXT]
    assert "<|im_start|>user name=unknown\nwho?" in example.text
    assert run_rotate_perspectives(spark, []) == []
