"""Conversations formatted as training windows of limited size.

A turn is written as ``<|turn|>role``, a line end, its text, ``<|end|>`` and a
line end.  Roles and texts hold no ``<`` once escaped, so nothing that a speaker
writes can end a turn or begin one, in this template or others that use such
marks.  A window takes new turns, and before them repeats the conversation's
system turn and a little of its history.  Only new assistant texts are trained on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketloom.llm.word_encoder import word_encoder

BEGIN, END = "<|turn|>", "<|end|>\n"
#: Characters that the template adds to a turn.
MARKS = len(BEGIN) + 1 + len(END)
#: Turns whose lengths are summed together; windows do not reach over the edge of such a block.
BLOCK_TURNS = 1024
TURNS_AT_ONCE = 500


def escape(text: Column) -> Column:
    """Write a text without ``<``; a backslash begins every escape."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))


def token_count(tokenizer_file: str, text: Column) -> Column:
    """How many tokens a text has."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(tokenizer_file)
        for texts in batches:
            sizes: list[int] = []
            for i in range(0, len(texts), TURNS_AT_ONCE):
                sizes += [len(ids) // 4 for ids in encoder.encode(texts.iloc[i : i + TURNS_AT_ONCE])]
            yield pd.Series(sizes, dtype="int64")

    return count(text)


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    budget: int = 2048,
    history: int = 256,
    history_turns: int = 2,
    target_role: str = "assistant",
) -> DataFrame:
    """Return ``(conv_id, block, window, text, n_repeated, targets)``, a row per training window.

    ``turns`` has columns ``conv_id, turn, role, text``; a null role or text is
    empty, null conversation ids are one conversation, and turns of equal number
    are ordered by role and text.  ``(block, window)`` orders a conversation's
    windows.  ``n_repeated`` is how many of the window's first turns earlier
    windows hold already.  ``targets`` are the code points to train on, as
    ``(start, length)`` in ``text``: the new texts of ``target_role``.

    Sizes are in tokens of ``tokenizer_file``, marks included, or in characters
    without one.  The running total of turn sizes chooses the windows: new turns that begin in the same half budget share one.  A turn of
    over half the budget gets a window of its own; turns are never cut.  Up to
    ``history_turns`` turns before a window are repeated as long as they
    take at most ``history``, and so is the system turn; these come
    on top of the budget.  Each block of 1024 turns is summed by itself, so a
    conversation of any length is spread over tasks.
    """
    width = budget // 2
    written = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        _escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    ).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    size = F.length("role") + F.length("text") + MARKS
    if tokenizer_file:
        size = token_count(tokenizer_file, _formatted({"role": F.col("role"), "text": F.col("text")}))

    in_order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    summed = written.withColumn("size", size.cast("long")).select(
        "*",
        F.row_number().over(in_order).alias("nth"),
        (F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("start"),
    )
    cell = F.floor(F.col("start") / width) * 2 + (F.col("size") > width).cast("int")
    placed = summed.withColumn("window", cell)
    placed = placed.withColumn("opens", ~F.lag("window").over(in_order).eqNullSafe(F.col("window")))

    # A turn is new in its own window and history in those that open soon after it.
    own = F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated"))
    later = [
        F.when(
            F.lead("opens", n).over(in_order) & (F.lead("start", n).over(in_order) - F.col("start") <= history),
            F.struct(F.lead("window", n).over(in_order).alias("window"), F.lit(True).alias("repeated")),
        )
        for n in range(1, history_turns + 1)
    ]
    copies = placed.withColumn("copies", F.array_compact(F.array(own, *later))).withColumn("copy", F.explode("copies"))
    turn = F.struct("turn", "nth", "role", "text", F.col("copy.repeated").alias("repeated"))
    windows = copies.groupBy("conv_id", "block", F.col("copy.window").alias("window")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    systems = (
        written.where("role = 'system'")
        .groupBy(F.col("conv_id").alias("of"))
        .agg(F.min(F.struct("turn", F.lit(0).alias("nth"), "role", "text", F.lit(True).alias("repeated"))).alias("system"))
    )
    joined = windows.join(systems, windows["conv_id"].eqNullSafe(systems["of"]), "left")
    leads = F.col("system.turn") < F.element_at("turns", 1)["turn"]
    full = joined.select(
        "conv_id", "block", "window", F.when(leads, F.concat(F.array("system"), "turns")).otherwise(F.col("turns")).alias("turns")
    )
    return full.select(
        "conv_id",
        "block",
        "window",
        F.array_join(F.transform("turns", _formatted), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        _targets(F.col("turns"), target_role).alias("targets"),
    )


def _formatted(turn: Column | dict[str, Column]) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit("\n"), turn["text"], F.lit(END))


def _targets(turns: Column, target_role: str) -> Column:
    """Where the new texts of a role stand: a running sum over the turns' lengths."""
    nothing = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        text_at = state["at"] + len(BEGIN) + F.length(turn["role"]) + 1
        span = F.struct(text_at.alias("start"), F.length(turn["text"]).alias("length"))
        wanted = (turn["role"] == target_role) & ~turn["repeated"]
        return F.struct(
            (text_at + F.length(turn["text"]) + len(END)).alias("at"),
            F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def read_each_window(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``(conv_id, block, window, turns, trained, formatted_chars)`` per window.

    ``turns`` are the roles and texts of the turns that are new in the window, in
    order; ``trained`` is the text under its loss mask.
    """
    parts = F.filter(F.split("text", "<\\|end\\|>\n", -1), lambda part: part != "")
    new = F.slice(parts, F.col("n_repeated") + 1, F.greatest(F.size(parts) - F.col("n_repeated"), F.lit(0)))
    read = F.transform(
        new,
        lambda part: F.struct(
            _unescape_role(F.substr(F.substring_index(part, "\n", 1), F.lit(len(BEGIN) + 1))).alias("role"),
            unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text"),
        ),
    )
    trained = F.transform("targets", lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])))
    return windows.select(
        "conv_id",
        "block",
        "window",
        read.alias("turns"),
        F.array_join(trained, "").alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read whole conversations back: ``(conv_id, turns, trained, formatted_chars)`` per conversation.

    The columns of :func:`read_each_window`, joined in order.  Each conversation
    becomes one row, so it must fit in memory; :func:`conversation_digests` has
    no such limit.
    """
    window = F.struct("block", "window", "turns", "trained")
    whole = read_each_window(windows).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(window)).alias("windows"), F.sum("formatted_chars").alias("formatted_chars")
    )
    return whole.select(
        "conv_id",
        F.flatten("windows.turns").alias("turns"),
        F.array_join("windows.trained", "").alias("trained"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame, **sizes) -> DataFrame:
    """What each conversation's windows read back as, in counts and digests.

    ``sizes`` are the settings of :func:`format_conversations`.  The windows of a
    conversation pass through one task in order, and the digests are updated
    window by window, so a conversation may be larger than memory.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read_each_window(format_conversations(turns, **sizes)).select(
        "conv_id",
        "block",
        "window",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("turns"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.col("trained").cast("binary").alias("trained"),
        "formatted_chars",
    )
    in_order = read.repartition("conv_id").sortWithinPartitions("conv_id", "block", "window")
    conv_id = read.select("conv_id").schema[0].dataType.simpleString()
    return in_order.drop("block", "window").mapInArrow(
        _digest,
        f"conv_id {conv_id}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows of the same conversation; only its counts and hash states are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    state: list | None = None

    def rows(done: list[list]) -> pa.RecordBatch:
        digested = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in done]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*digested), types)], names)

    for batch in batches:
        types[0] = batch.schema.field("conv_id").type
        done = []
        for window in zip(*batch.columns):
            conv, n_turns, said, loss_chars, trained, formatted_chars = (value.as_py() for value in window)
            if state is None or state[0] != conv:
                if state:
                    done.append(state)
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[1] += n_turns
            state[2].update(said)
            state[3] += loss_chars
            state[4].update(trained)
            state[5] += formatted_chars
        if done:
            yield rows(done)
    if state:
        yield rows([state])
