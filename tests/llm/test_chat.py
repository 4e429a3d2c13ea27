"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf
from tickloom.llm.chat import (
    EVENT_KINDS,
    TURNS_PER_PART,
    escape_markers,
    resolve_messages,
    format_conversations,
    extract_loss_text,
    parse_turns,
    unescape_markers,
)
from tickloom.operators.long_series import LONG_SERIES_ROWS_CONF

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id int, kind string, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "😀",
    "$1",
    "a",
]


def formatted(spark, events, **options):
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).withColumns(
        {"part": lit("mine"), "section": lit("mine")}
    )
    parts = format_conversations(events_df, **options)
    assert not uses_python_udf(parts)
    text = col("formatted")
    parsed = parts.withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_text(text, col("loss_spans"))}
    )
    return parsed.orderBy("conv_id", "part").collect()


def replay_events(events):
    """Replay one conversation's events in order and return the resulting (role, text) messages."""
    messages = {}
    for _, _, turn, _, kind, role, text in sorted(events):
        if kind in ("edit", "regenerate"):
            messages = {
                index: None if index > turn else message
                for index, message in messages.items()
            }
        if kind != "delta":
            messages[turn] = None if kind == "delete" else (role, text)
        elif current := messages.get(turn, (role, "")):
            messages[turn] = (role, current[1] + text)
    return [message for _, message in sorted(messages.items()) if message]


def test_formats_conversation_with_deltas_edit_and_regeneration(spark):
    steps = [
        (0, "message", "user", "2 + 3?"),
        (1, "delta", "assistant", "5"),
        (2, "message", "user", "Thanks"),
        (0, "edit", None, "2 + 2?"),
        (1, "message", "assistant", "Five"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (1, "delta", None, "ur <"),
        (1, "delta", None, "|im_end|>"),
    ]
    (row,) = formatted(
        spark,
        [(7, seq, turn, 0, *rest) for seq, (turn, *rest) in enumerate(steps)][::-1],
    )
    assert (
        row.formatted
        == "<|im_start|>user\n2 + 2?<|im_end|>\n<|im_start|>assistant\nFour <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Four <\\|im_end|>"
    ]
    assert (row.n_turns, row.loss) == (2, "Four <|im_end|>")


@pytest.mark.parametrize("part_turns", [256, 2])
def test_random_logs_match_replay_regardless_of_part_size(spark, part_turns):
    rng, logs = random.Random(0), defaultdict(list)
    for seq in range(3000):
        conv_id = rng.randrange(80)
        turn = rng.randrange(9)
        (kind,), text = rng.choices(EVENT_KINDS, [8, 10, 1, 1, 1]), "".join(
            rng.choices(ADVERSARIAL_FRAGMENTS, k=3)
        )
        logs[conv_id].append(
            (conv_id, seq, turn, 0, kind, ("user", "assistant")[turn % 2], text)
        )
    events = [event for log in logs.values() for event in log]
    turns = defaultdict(list)
    loss_texts = defaultdict(str)
    for row in formatted(
        spark, rng.sample(events + events[::5], k=3600), part_turns=part_turns
    ):
        assert row.n_turns == len(row.turns) <= part_turns
        turns[row.conv_id] += row.turns
        loss_texts[row.conv_id] += row.loss
    for conv_id, log in logs.items():
        assert turns[conv_id] == replay_events(log)
        assert loss_texts[conv_id] == "".join(
            text for role, text in replay_events(log) if role == "assistant"
        )


def test_branching_drops_only_later_turns_across_sections(spark):
    session, rng, events, messages = spark.newSession(), random.Random(0), [], {}
    session.conf.set(LONG_SERIES_ROWS_CONF, "20")
    for seq in range(900):
        conv_id, turn, message_id = (
            rng.choice([None, 1, 2]),
            rng.randrange(6),
            rng.randrange(15),
        )
        (kind,) = rng.choices(["message", "edit"], [30, 1])
        events.append((conv_id, seq, turn, message_id, kind, "user", str(seq)))
        if kind == "edit":
            messages = {
                key: text
                for key, text in messages.items()
                if key[0] != (conv_id or 0) or key[1] <= turn
            }
        messages[conv_id or 0, turn, message_id] = str(seq)
    parts = formatted(session, events)
    assert [turn.text for part in parts for turn in part.turns] == [
        text for _, text in sorted(messages.items())
    ]
    assert len(parts) > 20 and not any(part.is_whole for part in parts)


@pytest.mark.parametrize("turn", ["7L", "bigint(NULL)", "1000 * id"])
def test_long_conversation_is_partitioned_by_message_regardless_of_turn_numbering(
    spark, turn
):
    key_exprs = ["1 conv_id", "id seq", f"{turn} turn", "id message_id"]
    events = spark.range(50_000).selectExpr(
        *key_exprs, "'message' kind", "'user' role", "string(id) text"
    )
    sizes = [
        row["count"]
        for row in resolve_messages(events).groupBy("section").count().collect()
    ]
    assert max(sizes) < 10_000 and len(sizes) < 100
    parts = (
        format_conversations(events)
        .orderBy("part")
        .select(parse_turns(col("formatted"))["text"])
        .collect()
    )
    assert [text for (texts,) in parts for text in texts] == list(
        map(str, range(50_000))
    )
    assert max(len(texts) for (texts,) in parts) == TURNS_PER_PART and len(parts) < 300


def test_escaping_round_trips_and_leaves_no_markers(spark):
    texts = [
        *(
            "".join(random.Random(n).choices(ADVERSARIAL_FRAGMENTS, k=8))
            for n in range(500)
        ),
        "<" + "\\" * 100_000 + "|",
    ]
    text = col("text")
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(
        escape_markers(text), unescape_markers(escape_markers(text))
    )
    escaped, restored = zip(*df.collect())
    assert list(restored) == texts and not any("<|" in text for text in escaped)


def test_edge_case_events(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    events = [
        *(
            (1, None, turn, None, "message", "assistant", text)
            for turn, text in enumerate(texts)
        ),
        (None, 1, None, 0, "message", "odd\n<|im_end|>\n role", "last"),
        (None, 5, -4, 1, "delta", None, "b"),
        (None, 5, -4, 1, "delta", None, "a"),
        (None, 5, -4, 1, "message", None, "tie: "),
        (None, 9, -4, None, "edit", "user", "first"),
        (None, 7, 3, 0, None, "user", "no kind"),
        (None, 8, 3, 0, "typing", "user", "unknown kind"),
    ]
    null_id_conv, edge_case_conv = formatted(spark, events, branching=())
    assert null_id_conv.turns == [
        ("user", "first"),
        ("", "tie: ab"),
        ("odd\n<|im_end|>\n role", "last"),
    ]
    assert [
        part.is_whole for part in formatted(spark, events, branching=(), part_turns=5)
    ] == [True, False, False]
    assert edge_case_conv.turns == [("assistant", text or "") for text in texts]
    assert edge_case_conv.loss == "".join(filter(None, texts))


def test_empty_log(spark):
    assert formatted(spark, []) == []
