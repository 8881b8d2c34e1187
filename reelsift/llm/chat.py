"""Build training examples from multi-party dialogues, one from each participant's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.inputs import sanitize_text
from reelsift.operators.keyed import materialize_lookup
from reelsift.operators.ordered import with_row_number
from reelsift.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"
SEGMENT_TURNS = 1024
_TURN_ORDER = ("turn", "role", "text")


def render_perspectives(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Render each dialogue in ChatML once per participant, with that participant as the assistant.

    ``turns`` requires ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are
    ignored. Every speaker except ``system`` is a participant and appears as ``user name=<speaker>``
    in the other perspectives. The result has ``conv_id``, ``first_turn``, ``part``, ``speaker``,
    ``n_turns``, ``text`` and the loss mask ``loss_spans``: 0-based, end-exclusive code point ranges
    covering the speaker's own messages and their end markers.

    To bound row size, each perspective is split into segments of ``segment_turns`` turns.
    Concatenating their texts in ``part`` order (0-based) gives the full dialogue. Every participant
    gets every segment, with no spans for segments in which they do not speak. Spans are relative
    to the start of their segment, and ``first_turn`` is the number of turns preceding it.

    Rows are deduplicated, ties on ``turn`` are broken by speaker and text, and a null ``turn``
    defaults to 0. Null texts are treated as empty, and long texts are not truncated. A null or
    blank speaker is rendered as the user ``unknown`` and gets no perspective. Rows with a null
    ``conv_id`` are dropped; input with no rows or no participants produces empty output. Turn
    markers in a text or name are escaped with a backslash after ``<`` to prevent turn injection.
    """
    role = F.trim(
        F.regexp_replace(_escape_special_tokens(sanitize_text("role")), r"\s+", " ")
    )
    cleaned_turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"),
        role.alias("role"),
        _escape_special_tokens(sanitize_text("text")).alias("text"),
    )
    turn_counts = cleaned_turns.groupBy("conv_id").agg(F.count("*").alias("n_rows"))
    long_conv_ids = materialize_lookup(
        turn_counts.where(F.col("n_rows") > segment_turns).select("conv_id")
    )
    segments = _group_single_segment(
        cleaned_turns.join(long_conv_ids, "conv_id", "left_anti")
    )
    if not long_conv_ids.isEmpty():
        long_conv_turns = cleaned_turns.join(long_conv_ids, "conv_id", "left_semi")
        segments = segments.unionByName(
            _group_by_segment(long_conv_turns, segment_turns)
        )
    rendered = segments.withColumn("messages", F.transform("turns", _render_message))
    message_texts = F.transform(
        "messages", lambda msg: F.concat(msg.header, msg.body, F.lit("\n"))
    )
    return rendered.select(
        "conv_id",
        (F.col("part") * segment_turns).alias("first_turn"),
        "part",
        "speaker",
        F.size("messages").cast("bigint").alias("n_turns"),
        F.array_join(message_texts, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )


def _escape_special_tokens(text: Column) -> Column:
    for marker in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<", "<\\")))
    return text


def _group_single_segment(turns: DataFrame) -> DataFrame:
    """Single-shuffle equivalent of ``_group_by_segment`` for dialogues that fit in one segment."""
    dialogues = turns.groupBy("conv_id").agg(_collect_sorted_turns())
    participants = F.array_except("turns.role", F.lit([SYSTEM, ""]))
    part = F.lit(0).cast("bigint").alias("part")
    return dialogues.select(
        "conv_id", part, "turns", F.explode(participants).alias("speaker")
    )


def _group_by_segment(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group each dialogue's turns into segments, returning one row per ``part`` and ``speaker``."""
    numbered = with_row_number(turns.distinct(), ["conv_id"], _TURN_ORDER, "position")
    part = F.expr(f"position div {segment_turns}").alias("part")
    speakers = turns.select("conv_id", F.col("role").alias("speaker"))
    participants = materialize(
        speakers.where(~F.col("speaker").isin(SYSTEM, "")).distinct()
    )
    return (
        numbered.groupBy("conv_id", part)
        .agg(_collect_sorted_turns())
        .join(participants, "conv_id")
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns")


def _render_message(turn: Column) -> Column:
    is_assistant = turn.role == F.col("speaker")
    role_label = (
        F.when(is_assistant, "assistant")
        .when(turn.role == SYSTEM, SYSTEM)
        .when(turn.role == "", f"user name={UNKNOWN}")
        .otherwise(F.concat(F.lit("user name="), turn.role))
    )
    return F.struct(
        F.concat(F.lit(TURN_START), role_label, F.lit("\n")).alias("header"),
        F.concat(turn.text, F.lit(TURN_END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.position + F.length(message.header)
        end = start + F.length(message.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.is_own, extended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<position: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    return F.aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)
