"""Format conversations as training windows with a loss mask.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.  Control
strings inside roles and texts are escaped by one backslash after their ``<``, which reading removes.

Prefix sums of turn sizes deal the turns into windows at turn boundaries.  A size is a turn's formatted
length in UTF-8 bytes: a byte-level tokenizer never makes more tokens of it, whatever the language.
Each later window repeats the system turn and, as far as its budget allows, a limited history; only
assistant texts that appear for the first time are under the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = len("<|im_start|>\n<|im_end|>\n")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, budget: int = 4096, history: int = 512) -> DataFrame:
    """One row per window: conv_id, window, text, repeated (leading turns seen before) and
    loss, an array of (start, length) in code points of ``text``.

    No window exceeds ``budget`` tokens, repeated turns included, unless it holds nothing but a single
    turn that is larger by itself.  Every window repeats the system turn, unless that is larger than a window
    or doesn't fit beside the window's only turn, and up to ``history`` of what precedes it.

    The budget less what is repeated makes two strides.  Turns that start within the same stride of the
    prefix sum share a window, and a turn longer than a stride has its own.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows are ordered by turn,
    then role and text; nulls count as empty, a null conv_id names a conversation as well, and repeated rows stay.  The first turn of a conversation is retained if its role is system."""
    rows = turns.select(F.struct("conv_id").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = (F.octet_length(escape(F.col("role"))) + F.octet_length(escape(F.col("text"))) + MARKS).cast("long")
    rows = rows.select("*", F.row_number().over(order).alias("place"), size.alias("size"))
    before = Window.partitionBy("conv_id").orderBy("place")
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    system_size = F.first(F.when(is_system, F.col("size")).otherwise(0)).over(before)
    rows = rows.withColumn("start", F.sum("size").over(before) - F.col("size")).withColumn("system_size", system_size)
    reserved = F.when(F.col("system_size") < budget, F.col("system_size")).otherwise(0)
    stride = F.greatest(F.lit(1), (budget - history - reserved) / 2)
    rows = rows.withColumn("cell", F.floor(F.col("start") / stride)).withColumn("long", F.col("size") > stride)
    same = (F.lag("cell").over(before) == F.col("cell")) & ~F.lag("long").over(before) & ~F.col("long")
    rows = rows.withColumn("opens", F.when(F.col("place") == 1, 0).when(same, 0).otherwise(1))
    rows = rows.withColumn("window", F.sum("opens").over(before)).drop("cell", "long", "opens")

    # The next window in the conversation, where it starts and the room it has tell which turns it repeats.
    windows = rows.groupBy("conv_id", "window").agg(F.min("start").alias("start"), (budget - F.sum("size")).alias("room"), F.first("system_size").alias("system_size"))
    with_system = F.col("system_size") <= F.col("room")
    left = F.when(with_system, F.col("room") - F.col("system_size")).otherwise(F.col("room"))
    windows = windows.select("conv_id", "window", "start", with_system.alias("with_system"), F.least(left, F.lit(history)).alias("left"))
    following = Window.partitionBy("conv_id").orderBy("window")
    following_values = [F.lead(c).over(following).alias(f"next{n}") for c, n in (("window", ""), ("start", "_start"), ("left", "_left"))]
    windows = windows.select("conv_id", "window", "with_system", *following_values)
    rows = rows.join(windows.drop("with_system"), ["conv_id", "window"])
    recent = rows.where(F.col("next").isNotNull() & (F.col("next_start") - F.col("start") <= F.col("next_left")) & ~is_system)
    system = rows.where(is_system).select("conv_id", "place", "role", "text").join(windows.where("window > 0 AND with_system").select("conv_id", "window"), "conv_id")
    columns = ["conv_id", "window", "place", "role", "text"]
    repeated = recent.select("conv_id", F.col("next").alias("window"), "place", "role", "text").union(system.select(columns))
    every = rows.select(columns).withColumn("fresh", F.lit(True)).union(repeated.withColumn("fresh", F.lit(False)))

    head = F.concat(F.lit("<|im_start|>"), escape(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    shown = every.select("conv_id", "window", "place", "fresh", "role", head.alias("head"), body.alias("body"))
    shown = shown.withColumn("shown", F.concat("head", "body", F.lit("<|im_end|>\n")))
    inside = Window.partitionBy("conv_id", "window").orderBy("place")
    offset = F.sum(F.length("shown")).over(inside) - F.length("shown") + F.length("head")
    span = F.when(F.col("fresh") & (F.col("role") == "assistant"), F.struct(offset.alias("start"), F.length("body").alias("length")))
    parts = F.sort_array(F.collect_list(F.struct("place", "shown", "span")))
    return (
        shown.withColumn("span", span)
        .groupBy("conv_id", "window")
        .agg(parts.alias("parts"), F.count_if(~F.col("fresh")).alias("repeated"))
        .select("conv_id.conv_id", "window", F.array_join("parts.shown", "").alias("text"), "repeated", F.filter("parts.span", lambda s: s.isNotNull()).alias("loss"))
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from formatted windows, to verify them: conv_id, n_turns,
    turns_sha256 (role, line break, text, line break of every turn), loss_chars and loss_sha256 (the
    text under the loss mask, unescaped) and formatted_chars."""
    blocks = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda x: x != "")
    fresh = F.expr("slice(blocks, int(repeated) + 1, size(blocks))")
    turns = F.transform(fresh, lambda x: F.concat(unescape(F.substring(x, len("<|im_start|>") + 1, 1 << 30)), F.lit("\n")))
    masked = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.withColumn("blocks", blocks).select(
        "conv_id", "window", F.size(fresh).alias("n"), F.array_join(turns, "").alias("turns"), F.array_join(masked, "").alias("loss"), F.length("text").alias("chars")
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"
    )
