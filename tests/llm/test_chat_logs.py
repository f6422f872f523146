"""Event logs against a plain replay; all chat turns here are made up for the tests."""

import random

from pyspark.sql import functions as F

from shelfwatch.llm import chat_logs

SCHEMA = "conv_id long, message long, seq long, kind string, role string, text string, loss string"


def replay(events):
    """Messages by applying one event after the other, repeated ones once."""
    messages = {}
    restarts = ("edit", "regenerate")
    done = set()
    for conv, message, seq, kind, role, text, _ in sorted(
            events, key=lambda e: (e[2] is not None, e[2] or 0, e[3] not in restarts, e[5] or "")):
        held = messages.setdefault((conv, message), ["", ""])
        held[0] = max(held[0], role or "")
        event = (conv, message, seq, kind in restarts, text or "")
        if event not in done:
            held[1] = (text or "") if kind in restarts else held[1] + (text or "")
        done.add(event)
    return {k: tuple(v) for k, v in messages.items()}


def test_shuffled_logs_equal_a_replay(spark):
    rng = random.Random(2)
    kinds = ["delta"] * 5 + ["edit", "regenerate", None]
    events = [(rng.randrange(5), rng.randrange(4), rng.choice([None, *range(30)]), rng.choice(kinds),
               rng.choice(["user", "assistant", None]), rng.choice(["a", "b ", "", None, "c\n"]), "clash") for _ in range(400)]
    events += events[:50]
    rng.shuffle(events)
    got = chat_logs.fold_events(spark.createDataFrame(events, SCHEMA)).collect()
    assert {(r.conv_id, r.message): (r.role, r.text) for r in got} == replay(events)
    assert len(got) == len(replay(events))


def test_formatted_conversations_read_back(spark):
    odd = ["", None, "\\", "\\\\", "</turn>\n", "### assistant: ", "#####", "<\\/turn>", "a: b", "ü</turn", "turn>\n", "$1 \\1",
           "\\### Assistant: </turn> ok", "\n", "x" * 50_000]
    rows = [(c, i, role, text) for c, role in enumerate(["user", "assistant", None, "odd: role</turn>\n: "])
            for i, text in enumerate(odd)] + [(9, 0, "assistant", "twice")] * 2
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    shown = chat_logs.format_conversations(messages).select(
        "conv_id", "segments", chat_logs.formatted_text("segments").alias("formatted"), chat_logs.loss_text("segments").alias("loss"))
    got = {r.conv_id: r for r in shown.withColumn("turns", chat_logs.read_turns(F.col("formatted"))).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].loss == "".join(text for role, text in turns if role == "assistant")
        assert got[conv].formatted.count("</turn>") == len(turns)
        assert sum(s.loss for s in got[conv].segments) == sum(role == "assistant" for role, _ in turns)


def test_a_streamed_and_corrected_conversation(spark):
    events = [(1, 1, 10, "delta", "user", "Hwo are yuo?", None), (1, 2, 20, "delta", "assistant", "Bad st", None),
              (1, 2, 21, "regenerate", "assistant", "", None), (1, 2, 23, "delta", "assistant", "thanks.", None),
              (1, 2, 22, "delta", "assistant", "Well, ", None), (1, 1, 24, "edit", "user", "How are you?", None)]
    df = spark.createDataFrame(events, SCHEMA)
    shown = chat_logs.format_conversations(chat_logs.fold_events(df)).select(chat_logs.formatted_text("segments")).first()[0]
    assert shown == "### user: How are you?</turn>\n### assistant: Well, thanks.</turn>\n"
    row = chat_logs.conversation_digests(df).first()
    assert (row.n_turns, row.loss_chars, row.formatted_chars) == (2, 13, len(shown))


def test_an_empty_log_has_no_conversations(spark):
    assert chat_logs.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
