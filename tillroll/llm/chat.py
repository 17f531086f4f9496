"""Formatting conversations as training windows of bounded length.

Prefix sums of turn tokens place every turn on a line cut at regular steps.
The turns inside one step form a window; a turn that crosses a cut forms a
window of its own, so no window exceeds the step unless one turn alone does.
Each window also repeats the system turn and a limited history of the turns
before it.  The loss mask covers assistant texts, each in one window only:
repeated turns are never targets.

Texts are escaped so that no text can fake a control string, and the original
can be read back.  Only DataFrame functions are used.

Defined cases: null roles and texts count as empty; turns come in order of
turn number (null first), then role and text, and repeated rows all count; a
turn longer than a window stays whole; conversations without an id are one
conversation; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import join_keys, stored

START, STOP = "<|im_start|>", "<|im_end|>\n"
# Turns per block of a conversation: sums run over blocks first, so one very long conversation spreads out.
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    """``text`` with backslashes doubled and ``<|`` broken up, so that no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def estimated_tokens(role: Column, text: Column) -> Column:
    """A turn's size without a tokenizer: a token for every four characters, and four for the template."""
    return F.ceil((F.length(role) + F.length(text)) / 4) + 4


def placed_turns(turns: DataFrame, tokens: Column | None, step: int) -> DataFrame:
    """Turns with ``number`` (from 1), ``before`` (tokens of earlier turns) and the ``window`` they are new in."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = stored(
        turns.select(
            "conv_id",
            "turn",
            role.alias("role"),
            text.alias("text"),
            (estimated_tokens(role, text) if tokens is None else tokens).cast("long").alias("tokens"),
            F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**62))).alias("block"),
        ),
        "chat-turns",
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("conv_id", "block")
        .agg(F.sum("tokens").alias("n"), F.count("*").alias("rows"))
        .select(
            "conv_id",
            "block",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("tokens_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        )
    )
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cell, last_cell = F.floor(F.col("before") / step), F.floor((F.col("before") + F.col("tokens") - 1) / step)
    return (
        join_keys(rows, blocks, ["conv_id", "block"])
        .withColumn("number", F.col("rows_before") + F.row_number().over(order))
        .withColumn("before", F.col("tokens_before") + before)
        .withColumn("window", 2 * cell + F.when(last_cell > cell, 1).otherwise(0))
        .select("conv_id", "number", "role", "text", "tokens", "before", "window")
    )


def chat_windows(
    turns: DataFrame, tokens: Column | None = None, budget: int = 1024, history: int = 128, system: int = 128
) -> DataFrame:
    """Windows of ``budget`` tokens: ``conv_id, window, text, loss_spans, repeated``.

    ``history`` and ``system`` are the parts of the budget kept for repeated
    turns; a longer system turn is still repeated whole.  ``loss_spans`` are
    the start and end offsets of the target texts; ``repeated`` counts the
    turns at the window's start that earlier windows hold as new ones.
    """
    step = budget - history - system
    placed = stored(placed_turns(turns, tokens, step), "chat-placed")
    windows = placed.groupBy("conv_id", "window").agg(F.min("before").alias("from"), F.min("number").alias("first"))

    system_turns = placed.filter("role = 'system'")
    leading = system_turns.groupBy("conv_id").agg(F.min("number").alias("number"))
    retained = join_keys(system_turns, leading, ["conv_id", "number"]).drop("window")
    retained = join_keys(retained, windows, ["conv_id"]).filter("number < first")

    # History reaches back less than a step, so it lies in this cell of the line or the one before.
    next_cell = 2 * F.floor(F.col("window") / 2) + 3
    later = placed.join(leading.select(F.col("conv_id").alias("__c"), F.col("number").alias("__n")),
                        F.col("conv_id").eqNullSafe(F.col("__c")) & (F.col("number") == F.col("__n")), "left_anti")
    later = later.withColumn("window", F.explode(F.sequence(F.col("window") + 1, next_cell)))
    recalled = join_keys(later, windows, ["conv_id", "window"]).filter(F.col("from") - F.col("before") <= min(history, step))

    columns = ["conv_id", "window", "number", "role", "text"]
    pieces = (
        placed.select(*columns, F.lit(2).alias("part"))
        .unionByName(retained.select(*columns, F.lit(0).alias("part")))
        .unionByName(recalled.select(*columns, F.lit(1).alias("part")))
    )
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    body = escape(F.col("text"))
    pieces = pieces.withColumns({"head": head, "body": body}).withColumn("piece", F.concat("head", "body", F.lit(STOP)))
    ahead = Window.partitionBy("conv_id", "window").orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(ahead), F.lit(0)) + F.length("head")
    target = (F.col("part") == 2) & (F.col("role") == "assistant")
    span = F.when(target, F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end")))
    ordered = F.sort_array(F.collect_list(F.struct("part", "number", "piece")))
    return (
        pieces.withColumn("start", start)
        .groupBy("conv_id", "window")
        .agg(
            F.array_join(ordered["piece"], "").alias("text"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
            F.count_if(F.col("part") < 2).alias("repeated"),
        )
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Each window's new turns (``turns``: role and text) and its target texts (``targets``), unescaped."""
    pieces = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("repeated").cast("int"))
    role = r"^<\|im_start\|>((?:[^\\\n]|\\[\s\S])*+)\n"

    def turn(piece: Column) -> Column:
        name = F.regexp_extract(piece, role, 1)
        text = piece.substr(F.length(name) + len(START) + 2, F.length(piece))
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    targets = F.transform("loss_spans", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", "text", F.transform(new, turn).alias("turns"), targets.alias("targets"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its training windows hold, read back from them."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = read_back(chat_windows(turns)).select(
        "conv_id",
        F.size("turns").alias("n"),
        F.length("text").alias("chars"),
        F.struct("window", F.array_join(said, "").alias("turns"), F.array_join("targets", "").alias("targets")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    texts = whole.withColumns(
        {"turns": F.array_join(F.col("parts")["turns"], ""), "targets": F.array_join(F.col("parts")["targets"], "")}
    )
    return texts.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
