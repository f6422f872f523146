"""Rebuild conversations from event logs and format them for training.

A chat client logs what happens, not the final messages: answers arrive as
streamed deltas, users edit what they wrote, and answers are generated again.
``fold_events`` plays the log back into messages, ``format_conversations``
renders them with a template, and ``read_turns`` reads the result back.

A turn looks like ``### role: text</turn>`` and a line feed. Inside roles and
texts a backslash breaks up whatever looks like the template, so the marks
stand only where a turn starts or ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"


def _replaced(text: Column, *changes: tuple[str, str]) -> Column:
    for old, new in changes:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every mark of the template, and before every backslash."""
    return _replaced(text, ("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Messages ``(conv_id, message, role, text)`` from a log.

    ``events(conv_id, message, seq, kind, role, text)`` may come in any order:

    - ``delta`` appends its text to the message;
    - ``edit`` and ``regenerate`` replace all that the message held by their text.

    Any other kind counts as a delta. Logs repeat events, so those of one message
    with the same ``seq``, text and effect count once. At equal ``seq``, replacements
    come before deltas, and smaller texts first. A null text is empty, a null
    ``seq`` comes first. The role is the greatest that the message's events
    name, or empty. Other columns are left out.

    Drafts that were replaced are dropped before any text is gathered, and a
    message is the largest group, so a long conversation is shared among tasks.
    """
    text = F.coalesce("text", F.lit(""))
    adds = ~F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    message = Window.partitionBy("conv_id", "message")
    log = events.select("conv_id", "message", "role", F.struct("seq", adds.alias("adds"), text.alias("text")).alias("event"))
    return (log.withColumn("since", F.max(F.when(~F.col("event.adds"), F.col("event"))).over(message))
            .withColumn("role", F.max("role").over(message))
            .where("since IS NULL OR event >= since")
            .groupBy("conv_id", "message")
            .agg(F.coalesce(F.max("role"), F.lit("")).alias("role"),
                 F.array_join(F.transform(F.array_sort(F.collect_set("event")), lambda e: e.text), "").alias("text")))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments(text, loss)``.

    The formatted conversation is the segments' texts one after the other;
    ``loss`` marks those to train on, the texts of ``trained_role``. Turns come in
    the order of ``message``, equal ones by role and text; none is dropped. Null
    roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    part = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit(TURN_START), _replaced(escape(role), (ROLE_END, ":\\ ")), F.lit(ROLE_END))
    turn = F.array(part(head, F.lit(False)), part(escape(text), role == trained_role),
                   part(F.lit(TURN_END), F.lit(False)))
    return (messages.select("conv_id", F.struct("message", turn.alias("parts")).alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t.parts)).alias("segments")))


def formatted_text(segments: str | Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def loss_text(segments: str | Column) -> Column:
    """All text to train on, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    def turn(shown: Column) -> Column:
        role = F.substring_index(shown, ROLE_END, 1)
        return F.struct(unescape(F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))).alias("role"),
                        unescape(F.substring(shown, F.length(role) + len(ROLE_END) + 1, F.length(shown))).alias("text"))
    return F.transform(F.filter(F.split(formatted, TURN_END, -1), lambda s: s != ""), turn)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Per conversation of a log, read back from its formatted form: the number of
    turns, digests of the turns and of the text to train on, and both lengths."""
    texts = format_conversations(fold_events(events)).select(
        "conv_id", formatted_text("segments").alias("formatted"), loss_text("segments").alias("trained"))
    turns = texts.withColumn("turns", read_turns(F.col("formatted")))
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
