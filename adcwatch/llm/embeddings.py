"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; the nearest signed axis is its hash.
Two rotations name a bucket of a table.  A vector is stored in one bucket per table and looks into
several: those of the nearest and second nearest axes.  Pairs that meet are verified by exact cosine.
A pair that meets in several tables, or from both sides, counts once.

Many buckets travel together as a packet, so that a vector is shuffled once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.llm.components import connected_components

COSINE = 0.95
TABLES = 10
PROBES = 4
#: Vectors for each packet of a table.  Packets with over PROBES times as many rows are split into blocks.
PACKET = 1 << 16
#: Cosines and links held at a time.
CHUNK = 2_000_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every column; the height is a power of two."""
    half = 1
    while half < len(x):
        pairs = x.reshape(-1, 2, half, x.shape[1])
        x = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1).reshape(x.shape)
        half *= 2
    return x


def nearest_axes(vectors: np.ndarray) -> np.ndarray:
    """The nearest and second nearest signed axis of every row: (row, table, rotation, 2)."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((width, n))
    padded[:size] = vectors.T
    signs = np.random.Generator(np.random.PCG64(11)).choice([-1.0, 1.0], (TABLES, 2, 3, width))
    found = np.empty((n, TABLES, 2, 2), "<u2")
    rows = np.arange(n)
    for t in range(TABLES):
        for r in range(2):
            x = padded
            for s in signs[t, r]:
                x = hadamard(x * s[:, None])
            away = np.abs(x)
            for place in range(2):
                axis = away.argmax(axis=0)
                found[:, t, r, place] = 2 * axis + (x[axis, rows] < 0)
                away[axis, rows] = -1
    return found


def buckets(axes: np.ndarray) -> np.ndarray:
    """For every row and table the PROBES buckets to look into, its own one first."""
    first, second = axes[:, :, 0].astype(np.int64), axes[:, :, 1].astype(np.int64)
    return ((first[:, :, :, None] << 16) | second[:, :, None, :]).reshape(len(axes), TABLES, PROBES)


def packets(looks: np.ndarray, parts: int) -> np.ndarray:
    """The packet that holds each bucket, among ``parts`` of its table."""
    mixed = (looks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return (mixed % np.uint64(parts)).astype(np.int64)


def _first_meeting(looks: np.ndarray, ids: np.ndarray, i: np.ndarray, j: np.ndarray, table: int) -> np.ndarray:
    """Whether this table is the first where i and j meet; if both see each other there, the smaller id's look counts."""
    meets = lambda a, b, t: (looks[a, t] == looks[b, t, :1]).any(axis=1)
    first = (ids[i] < ids[j]) | ~meets(j, i, table)
    for t in range(table):
        first &= ~(meets(i, j, t) | meets(j, i, t))
    return first


def _groups(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Every linked id with the smallest id that these links lead to."""
    rows, codes = np.unique(np.concatenate([i, j]), return_inverse=True)
    order = np.argsort(ids[rows])
    rows, codes = rows[order], np.argsort(order)[codes]
    x, y, least = codes[: len(i)], codes[len(i) :], np.arange(len(rows))
    while True:
        before = least.copy()
        np.minimum.at(least, x, least[y])
        np.minimum.at(least, y, least[x])
        least = least[least]
        if (before == least).all():
            return pd.DataFrame({"id": ids[rows], "links": 0, "other": ids[rows[least]]})


def _compare(rows: pd.DataFrame, table: int, looks: np.ndarray, inside: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    """Links among the rows of one packet that share a bucket: the number of vectors each links with
    here first, and the ids that belong together."""
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    stored = np.flatnonzero(inside[:, 0] & rows["stored"].to_numpy())
    stored = stored[np.argsort(looks[stored, table, 0], kind="stable")]
    held, starts, counts = np.unique(looks[stored, table, 0], return_index=True, return_counts=True)
    asking, probe = np.nonzero(inside & rows["asks"].to_numpy()[:, None])
    wanted = looks[asking, table, probe]
    order = np.argsort(wanted, kind="stable")
    asking, wanted = asking[order], wanted[order]
    lows, highs = np.searchsorted(wanted, held), np.searchsorted(wanted, held, "right")

    links, out, found, size = np.zeros(len(ids), np.int64), [], [], 0

    def settle() -> None:
        i, j = (np.concatenate(side) for side in zip(*found))
        out.append(_groups(i, j, ids))
        first = _first_meeting(looks, ids, i, j, table)
        i, j = i[first], j[first]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])

    for start, count, low, high in zip(starts.tolist(), counts.tolist(), lows.tolist(), highs.tolist()):
        there = stored[start : start + count]
        step = max(1, CHUNK // count)
        for at in range(low, high, step):
            here = asking[at : min(high, at + step)]
            i, j = np.nonzero(vectors[here] @ vectors[there].T >= COSINE)
            i, j = here[i], there[j]
            other = ids[i] != ids[j]
            if other.any():
                found.append((i[other], j[other]))
                size += len(i)
            if size > CHUNK:
                settle()
                found, size = [], 0
    if found:
        settle()
    some = links > 0
    out.append(pd.DataFrame({"id": ids[some], "links": links[some], "other": ids[some]}))
    return pd.concat(out)


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept): how many other vectors have a cosine of at least 0.95 with
    each one, and the smallest id reachable by such links.

    Equal vectors are one class, compared once.  Vectors that are null, empty or zero, or that
    hold a null or non-finite component, link with nothing; so do vectors of different lengths.
    Vectors have up to 32,768 components."""
    raw = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    number = "<f4" if raw.schema["v"].dataType.simpleString() == "array<float>" else "<f8"
    if number == "<f8":
        raw = raw.withColumn("v", F.col("v").cast("array<double>"))
    sound = F.size("v") > 0
    sound &= F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = raw.where(sound & F.col("id").isNotNull())
    classes = usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    parts = classes.count() // PACKET + 1

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                for at in range(0, len(part), 2000):
                    rows = part.iloc[at : at + 2000]
                    v = np.stack(rows["v"]).astype(number)
                    axes = nearest_axes(unit(v))
                    homes = packets(buckets(axes), parts) + parts * np.arange(TABLES)[:, None]
                    yield pd.DataFrame(
                        {"id": rows["id"], "copies": rows["copies"], "size": size, "vector": [x.tobytes() for x in v],
                         "axes": [x.tobytes() for x in axes], "packets": [np.unique(x) for x in homes.reshape(len(v), -1)]}
                    )

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, part = divmod(int(key[0]), parts)
        axes = np.frombuffer(b"".join(rows["axes"]), "<u2").reshape(-1, TABLES, 2, 2)
        v = np.frombuffer(b"".join(rows["vector"]), number).reshape(len(rows), -1)
        looks = buckets(axes)
        return _compare(rows, table, looks, packets(looks[:, table], parts) == part, unit(v))

    def unit(v: np.ndarray) -> np.ndarray:
        v = v.astype(float)
        v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    signed = classes.mapInPandas(hashed, "id long, copies long, size int, vector binary, axes binary, packets array<long>").checkpoint()
    counted = signed.select("size", F.explode("packets").alias("packet")).groupBy("packet", "size").agg(F.count("*").alias("rows"))
    blocks = counted.select("packet", "size", F.ceil(F.col("rows") / (PROBES * PACKET)).alias("blocks"))
    places = signed.select("id", "copies", "size", "vector", "axes", F.explode("packets").alias("packet")).join(blocks, ["packet", "size"])
    # In a packet of several blocks, every block asks every block.
    places = places.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = F.expr("""transform(sequence(0, 2 * blocks - 1), k -> IF(k < blocks,
        struct(block AS x, k AS y, true AS asks, k = block AS stored), struct(k - blocks AS x, block AS y, k - blocks = block AS asks, true AS stored)))""")
    places = places.withColumn("pair", F.explode(F.array_distinct(pairs))).select("*", "pair.*").drop("pair", "block", "blocks")
    found = places.groupBy("packet", "size", "x", "y").applyInPandas(compared, "id long, links long, other long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts_found = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classed = classes.select("v", F.col("id").alias("class"), "copies")
    known = usable.select("id", "v").join(classed, "v").select("id", "class", "copies")
    known = known.join(links.withColumnRenamed("id", "class"), "class", "left").join(parts_found.withColumnRenamed("id", "class"), "class", "left")
    known = known.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component_id")).distinct()
    out = raw.select("id").join(known, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True))).withColumnRenamed("id", id_col)
