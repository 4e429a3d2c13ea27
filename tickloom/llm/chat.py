"""Reconstruct conversations from event logs and render them for training with a loss mask, entirely in Spark SQL.

A rendered turn consists of `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tickloom.functions.arrays import prefix_scan
from tickloom.functions.series import SeriesSpec
from tickloom.llm.columns import null_to_empty
from tickloom.operators.long_series import find_chunk_boundaries
from tickloom.validation import require_columns, require_positive

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENT_KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
EVENT_COLUMNS = ("conv_id", "seq", "turn", "message_id", "kind", "role", "text")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_MAX_TURN = 2**63 - 1
_MESSAGE_SERIES = SeriesSpec(("conv_id",), ("turn", "message_id"))
# Approximate cost of processing one message and its events, relative to one row of price data.
_MESSAGE_WEIGHT = 16


def resolve_messages(
    events: DataFrame, branching: Sequence[str] = (EDIT, REGENERATE)
) -> DataFrame:
    """Replay an event log with the `EVENT_COLUMNS` and return the final state of each remaining message.

    The output columns are section (conv_id, piece), is_whole, turn, message_id, role and text.

    Messages are keyed and ordered by their integer `turn` and their `message_id`. Events are applied in `seq` order:
    `message`, `edit` and `regenerate` replace the text, `delta` appends to it, and `delete` removes the message. The
    latest non-null role is used. An event whose kind is in `branching` also discards any later turns written before
    it, as a chat UI does.

    The log is shuffled once, by section. Conversations with thousands of messages are split into chunks (`piece`) of
    roughly equal message count, regardless of turn numbering, to spread them across tasks. `is_whole` is true if the
    conversation was not split.

    Events are deduplicated, and those with an unknown or null kind are dropped. Null texts and roles become empty
    strings. Null conv_ids form one separate conversation, null turns sort last, and a null seq or message_id sorts
    first. Among events with the same seq, deltas apply last, and remaining ties are broken by kind and text. Other
    columns are ignored.
    """
    require_columns(events, EVENT_COLUMNS, "event")
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    event_log = (
        events.filter(col("kind").isin(*EVENT_KINDS))
        .select(*EVENT_COLUMNS)
        .withColumn("turn", turn)
    )
    boundaries = find_chunk_boundaries(
        event_log.select(*_MESSAGE_SERIES.columns).distinct(),
        _MESSAGE_SERIES,
        _MESSAGE_WEIGHT,
    )
    # Wrapping in structs makes joins on conv_id and comparisons on seq null-safe.
    event_log = boundaries.add_piece(event_log, "piece").select(
        struct("conv_id", "piece").alias("section"),
        (~boundaries.is_cut()).alias("is_whole"),
        "turn",
        "message_id",
        struct("seq").alias("seq"),
        "kind",
        "role",
        null_to_empty("text").alias("text"),
    )
    branch_seq = when(col("kind").isin(list(branching)), col("seq"))
    preceding_branches = (
        _get_preceding_branches(event_log.filter(~col("is_whole")), branch_seq)
        if boundaries.positions
        else None
    )
    messages = _drop_abandoned_messages(
        _aggregate_message_events(
            event_log.repartition("section").distinct(), branch_seq
        ),
        preceding_branches,
    )
    return messages.select("section", "is_whole", "turn", "message_id", "role", "text")


def format_conversations(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    branching: Sequence[str] = (EDIT, REGENERATE),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log as training text, with no shuffle beyond `resolve_messages`. See that function for edge cases.

    Returns conv_id, part, is_whole, n_turns, `formatted` and `loss_spans`: the (start, end) code point offsets of each
    text whose role is in `loss_roles`. Concatenating a conversation's parts in order gives its full rendering. Each
    part has at most `part_turns` messages, part numbers may have gaps, and `is_whole` is true for single-part
    conversations. Message text is never split or truncated.
    """
    require_positive(part_turns=part_turns)
    section_series = SeriesSpec(("section",), _MESSAGE_SERIES.order)
    part_in_chunk = call_function(
        "div", row_number().over(section_series.ordered()) - 1, lit(part_turns)
    )
    part_columns = {
        "part": shiftleft(col("section.piece").cast("long"), 32) + part_in_chunk,
        "is_whole": col("is_whole")
        & (count("*").over(section_series.whole()) <= part_turns),
    }
    return _render_conversations(
        resolve_messages(events, branching).withColumns(part_columns), loss_roles
    )


def escape_markers(text: Column) -> Column:
    """Escape turn markers by inserting a backslash into each `<|`, including those that are already escaped."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_markers(text: Column) -> Column:
    """Restore the exact text that was passed to `escape_markers`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of unescaped (role, text) structs."""
    pattern = lit(rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E")
    roles, texts = (regexp_extract_all(formatted, pattern, group) for group in (1, 2))
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape_markers(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return array_join(transform(span_texts, lambda text: unescape_markers(text)), "")


def _aggregate_message_events(event_log: DataFrame, branch_seq: Column) -> DataFrame:
    """Aggregate events into one row per message, collecting only the deltas since its text was last replaced."""
    message_keys = ["section", "turn", "message_id"]
    seq = col("seq")
    is_delta = col("kind") == DELTA
    event_log = event_log.withColumn(
        "restarted", F.max(when(~is_delta, seq)).over(Window.partitionBy(*message_keys))
    )
    is_current = col("restarted").isNull() | (seq >= col("restarted"))
    base_event = F.max(when(~is_delta, struct("seq", "kind", "text")))
    deltas = sort_array(
        collect_list(when(is_delta & is_current, struct("seq", "text")))
    )
    return event_log.groupBy(*message_keys, "is_whole").agg(
        null_to_empty(
            F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"]
        ).alias("role"),
        concat_ws("", base_event["text"], deltas["text"]).alias("text"),
        base_event["kind"].eqNullSafe(DELETE).alias("deleted"),
        coalesce(F.max("restarted"), F.min(seq)).alias("written"),
        F.max(branch_seq).alias("branched"),
    )


def _get_preceding_branches(event_log: DataFrame, branch_seq: Column) -> DataFrame:
    """For each section, return the preceding chunks' `last_turn` and latest branch seq, with and without that turn.

    Both are needed because a turn can continue into the next chunk, and a branch does not discard its own turn.
    """
    conversation_window = Window.partitionBy("section.conv_id")
    unbounded = Window.unboundedPreceding
    preceding_turns = conversation_window.orderBy("turn").rangeBetween(unbounded, -1)
    preceding_chunks = conversation_window.orderBy("section.piece").rangeBetween(
        unbounded, -1
    )
    source_columns = {
        "last_turn": "turn",
        "up_to_last_turn": "branched",
        "before_last_turn": "before",
    }
    return (
        event_log.groupBy("section", "turn")
        .agg(F.max(branch_seq).alias("branched"))
        .withColumn(
            "is_last", col("turn") == F.max("turn").over(Window.partitionBy("section"))
        )
        .groupBy("section", "is_last")
        .agg(F.max("turn").alias("turn"), F.max("branched").alias("branched"))
        .withColumn("before", F.max("branched").over(preceding_turns))
        .withColumns(
            {
                name: F.max(source).over(preceding_chunks)
                for name, source in source_columns.items()
            }
        )
        .filter("is_last")
        .select("section", *source_columns)
    )


def _drop_abandoned_messages(
    messages: DataFrame, preceding_branches: DataFrame | None
) -> DataFrame:
    """Drop deleted messages and messages on abandoned branches."""
    preceding_turns = (
        Window.partitionBy("section")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    messages = messages.withColumn("cut", F.max("branched").over(preceding_turns))
    if preceding_branches is not None:
        preceding_cutoff = expr(
            "if(turn > last_turn, up_to_last_turn, before_last_turn)"
        )
        # Safe to broadcast: there are at most two chunks per boundary, and a setting caps the number of boundaries.
        messages = messages.join(
            broadcast(preceding_branches), "section", "left"
        ).withColumn("cut", greatest("cut", preceding_cutoff))
    return messages.filter(
        ~col("deleted") & (col("cut").isNull() | (col("written") >= col("cut")))
    )


def _render_conversations(messages: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    turn = struct(
        "turn",
        "message_id",
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("header"),
        escape_markers(col("text")).alias("body"),
        col("role").isin(list(loss_roles)).alias("has_loss"),
    )
    turns = col("turns")
    rendered_turns = transform(
        turns, lambda turn: concat(turn["header"], turn["body"], lit(TURN_END))
    )
    end_offsets = prefix_scan(
        transform(rendered_turns, lambda text: F.length(text)),
        lambda acc, length: acc + length,
    )

    def loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            turn["has_loss"],
            struct((end - F.length(turn["body"])).alias("start"), end.alias("end")),
        )

    return (
        messages.groupBy("section", "part", "is_whole")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "section.conv_id",
            "part",
            "is_whole",
            size(turns).cast("long").alias("n_turns"),
            array_join(rendered_turns, "").alias("formatted"),
            F.filter(
                zip_with(turns, end_offsets, loss_span), lambda span: span.isNotNull()
            ).alias("loss_spans"),
        )
    )
