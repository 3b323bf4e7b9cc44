"""Order documents along a Hilbert curve over their metadata and cut the order into shards.

Source, language and text size are quantised to one coordinate each.  Documents that are near in
all three get near curve positions, so each shard's files cover a narrow range of every column and
readers can skip most of them, whichever column they filter on.  Shard sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 8


def hilbert_sql(n: int) -> str:
    """SQL for the Hilbert curve position of ``point``, an array of n integers below 2**BITS."""
    bit = f"shiftleft(1, {BITS - 1} - step div {n})"
    # From the highest bit down, each coordinate either mirrors the first one or swaps low bits with it.
    turned = f"""aggregate(sequence(0, {(BITS - 1) * n - 1}), point, (x, step) -> IF(x[step % {n}] & {bit} <> 0,
        transform(x, (v, i) -> IF(i = 0, v ^ ({bit} - 1), v)),
        transform(x, (v, i) -> IF(step % {n} <> 0 AND (i = 0 OR i = step % {n}), v ^ ((x[0] ^ x[step % {n}]) & ({bit} - 1)), v))))"""
    gray = "transform(turned, (v, i) -> aggregate(slice(turned, 1, i + 1), 0, (a, b) -> a ^ b))"
    flips = f"aggregate(sequence(1, {BITS - 1}), 0, (t, b) -> IF(gray[{n - 1}] & shiftleft(1, b) <> 0, t ^ (shiftleft(1, b) - 1), t))"
    joined = f"aggregate(sequence(0, {BITS * n - 1}), 0L, (h, s) -> h * 2 + (shiftright(gray[s % {n}] ^ flips, {BITS - 1} - s div {n}) & 1))"
    let = lambda name, value, then: f"transform(array({value}), {name} -> {then})[0]"
    return let("turned", turned, let("gray", gray, let("flips", flips, joined)))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """(id, size, text_crc32, curve, shard, slot) for every row.

    ``size`` is the text's UTF-8 length plus 16, ``slot`` counts from 0 within a shard.  Null values are
    a coordinate of their own and a null text counts as empty.  Rows that tie on the curve are ordered
    by id, then checksum; repeated rows each get a slot.  Empty tables give no rows."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 16
    categories = [F.pmod(F.xxhash64(F.col(c)), F.lit(1 << BITS)) for c in by]
    length = F.least(F.floor(F.log2(size) * 8), F.lit((1 << BITS) - 1))
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.array(*[c.cast("int") for c in (*categories, length)]).alias("point"))
    rows = rows.withColumn("curve", F.expr(hilbert_sql(len(by) + 1))).drop("point")
    # After a range sort, a row's number is its place in its partition plus the rows before that partition.
    order = ["curve", "id", "text_crc32"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = placed.select("*", part.alias("part"), row.alias("row")).drop("at")
    counts = placed.groupBy("part").agg(F.count("*").alias("n"))  # a row for each partition
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    counts = counts.select("part", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    ranked = placed.join(counts, "part").withColumn("rank", F.col("before") + F.col("row"))
    ranked = ranked.withColumn("shard", F.expr(f"int(rank * {shards} div total)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")  # the lowest rank of the shard
    return ranked.select(F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", (F.col("rank") - first).alias("slot"))
