"""Chat training texts: conversations cut into windows of a token budget, with a loss mask.

Prefix sums of the turns' tokens place the cuts, always between turns. Every window starts with the
conversation's system turn and repeats the last turns before it as context. Only assistant texts
that are new in a window are under its loss mask, so each is learned from once.

A turn reads ``<|role|>text<|end|>``. In texts a tilde goes into everything that could be read as the
start of such a mark, and comes out again when the window is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.columns import record

BUDGET = 2048
HISTORY = 256
END = "<|end|>"
TURN = "struct<n: int, role: string, text: string, tokens: bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*+)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*+)\|", r"<$1|")


def _written(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.replace(turn["role"], F.lit("|"), F.lit("|~")), F.lit("|>"), escape(turn["text"]), F.lit(END))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """(conv_id, window, text, repeated, loss) from ``conversations`` (conv_id, turn, role, text).

    ``repeated`` counts the turns at the start of ``text`` that an earlier window had; ``loss`` lists the
    assistant texts to learn from as (start, stop) in code points. A window's turns take at most
    ``budget`` tokens, and those it repeats beside the system turn at most ``history``; a turn that is
    too long for that stands whole in a window of its own. ``tokens`` names a column with each turn's tokens as it is
    written, marks included; without one its UTF-8 bytes count, which no byte-level tokenizer exceeds. A conversation has a system turn if its first
    turn has that role. Turns are in order of ``turn``, then role and text, nulls first; null roles and
    texts are empty. Repeated rows are turns of their own; rows without conv_id form one conversation.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    size = F.col(tokens) if tokens else F.octet_length(_written({"role": role, "text": text}))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), size.cast("bigint").alias("tokens"))
    of = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = of.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"n": F.row_number().over(of), "system": F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(so_far)})
    # New turns take half of what the system turn leaves: with one that began in the half before, they still fit.
    half = F.greatest(F.floor((F.lit(budget) - F.col("system")) / 2), F.lit(1))
    long = (F.col("tokens") > half) & ~((F.col("n") == 1) & (F.col("system") > 0))
    turns = turns.withColumns({"stop": F.sum("tokens").over(so_far) - F.col("system"), "half": half, "long": long.cast("int")})
    turns = turns.withColumns({"part": F.greatest(F.floor((F.col("stop") - 1) / F.col("half")), F.lit(0)), "apart": 2 * F.sum("long").over(so_far) - F.col("long")})

    turn = F.struct("n", "role", "text", "tokens")
    windows = turns.groupBy("conv_id", "part", "apart").agg(F.sort_array(F.collect_list(turn)).alias("new"), F.first("system").alias("system"))
    by_window = Window.partitionBy("conv_id").orderBy("part", "apart")
    first = F.first(F.when(F.col("system") > 0, F.slice("new", 1, 1))).over(by_window.rowsBetween(Window.unboundedPreceding, 0))
    tail = _last_turns(F.filter("new", lambda t: (t["n"] > 1) | (F.col("system") == 0)), F.lit(history))
    windows = windows.withColumn("tail", tail).select(
        "conv_id", "new", "system", (F.row_number().over(by_window) - 1).alias("window"), first.alias("opening"), F.lag("tail").over(by_window).alias("tail"))
    none = F.array().cast(f"array<{TURN}>")
    left = F.lit(budget) - F.col("system") - _tokens(F.col("new"))
    context = F.when(F.col("window") > 0, F.concat(F.coalesce("opening", none), _last_turns(F.coalesce("tail", none), left))).otherwise(none)
    windows = windows.select("conv_id", "window", "new", context.alias("context"))

    before = F.array_join(F.transform("context", _written), "")
    pieces = F.transform("new", lambda t: record(learn=t["role"] == "assistant", text=_written(t), length=F.length(escape(t["text"]))))
    windows = windows.select("conv_id", "window", before.alias("before"), F.size("context").alias("repeated"), pieces.alias("pieces"))

    def add(done: Column, p: Column) -> Column:
        stop = done["stop"] + F.length(p["text"])
        span = record(start=stop - len(END) - p["length"], stop=stop - len(END))
        return record(stop=stop, loss=F.when(p["learn"], F.concat(done["loss"], F.array(span))).otherwise(done["loss"]))

    start = record(stop=F.length("before"), loss=F.array().cast("array<struct<start: int, stop: int>>"))
    return windows.select("conv_id", "window", F.concat("before", F.array_join("pieces.text", "")).alias("text"), "repeated",
                          F.aggregate("pieces", start, add, lambda done: done["loss"]).alias("loss"))


def _tokens(turns: Column) -> Column:
    return F.aggregate(turns, F.lit(0).cast("bigint"), lambda a, t: a + t["tokens"])


def _last_turns(turns: Column, limit: Column) -> Column:
    """As many of the last turns as have at most ``limit`` tokens together."""
    counted = F.aggregate(F.reverse(turns), record(tokens=F.lit(0).cast("bigint"), n=F.lit(0)),
                          lambda a, t: record(tokens=a["tokens"] + t["tokens"], n=a["n"] + (a["tokens"] + t["tokens"] <= limit).cast("int")),
                          lambda a: a["n"])
    return F.slice(turns, F.size(turns) - counted + 1, counted)


def read_windows(windows: DataFrame) -> DataFrame:
    """(conv_id, window, chars, turns, learned) from formatted windows.

    ``chars`` is the length of the window's text, ``turns`` the (role, text) turns that are new in it,
    and ``learned`` the texts under its loss mask.
    """
    marked = F.split("text", r"<\|end\|>")
    new = F.slice(marked, F.col("repeated") + 1, F.size(marked) - 1 - F.col("repeated"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "|>", 1)
        text = F.substring(piece, F.length(role) + 3, F.length(piece))
        return record(role=F.replace(F.substring(role, F.lit(3), F.length(role)), F.lit("|~"), F.lit("|")), text=unescape(text))

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["stop"] - s["start"])))
    return windows.select("conv_id", "window", F.length("text").cast("bigint").alias("chars"), F.transform(new, turn).alias("turns"), learned.alias("learned"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what reading its formatted windows gives back: turns, learned texts and their digests."""
    read = read_windows(format_windows(conversations))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    turns, learned = F.flatten("w.turns"), F.array_join(F.flatten("w.learned"), "")
    return whole.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
