"""Compress vectors to a few bytes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks come from Lloyd's rounds with two trees.  A block of vectors has a tree over its parts at each
position, whose nodes know their bounds and the sum of their parts; the entries of a codebook have one as
well.  Pairs of nodes descend together.  A pair goes as soon as its entries are too far from the parts
for another pair to lose against it.  Where a single entry is left, the whole node takes it with its
known sum; only parts in leaves with several entries left are compared one by one.  All numbers are
integers, so blocks and their order do not matter.

Trees are built once.  A round reads them, and only sums of fixed size reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.llm.blocks import is_finite, matrices
from adcwatch.operators.joins import broadcast_if_small

#: Vectors in a block, and at most so many parts in a leaf of its trees.
BLOCK = 8192
LEAF = 16


def starts_of(n: int, level: int) -> np.ndarray:
    """Where the nodes of a tree's level begin among ``n`` members."""
    return (np.arange(1 << level) * n) >> level


def members(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places from every start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def depth_of(n: int, leaf: int) -> int:
    """Levels below the root, so that leaves have at least ``leaf`` members and fewer than twice as many."""
    return max(0, (n // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Points in the order of a tree's leaves: every node is halved along its widest side."""
    order = np.arange(len(points))
    for level in range(depth_of(len(points), leaf)):
        starts, held = starts_of(len(points), level), points[order]
        widest = (np.maximum.reduceat(held, starts) - np.minimum.reduceat(held, starts)).argmax(axis=1)
        node = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(points)))
        order = order[np.lexsort((held[np.arange(len(held)), widest[node]], node))]
    return order


class Tree:
    """Bounds, sums and places of all nodes, level by level, of points in tree order."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.depth = depth_of(len(points), leaf)
        self.starts = [starts_of(len(points), level) for level in range(self.depth + 1)]
        self.lengths = [np.diff(s, append=len(points)) for s in self.starts]
        kinds = (np.minimum, np.maximum, np.add)
        levels = [[kind.reduceat(points, self.starts[-1]) for kind in kinds]]
        for _ in range(self.depth):
            levels.append([kind(x[::2], x[1::2]) for kind, x in zip(kinds, levels[-1])])
        self.low, self.high, self.sums = zip(*reversed(levels))


def nearest_entries(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codebook's nearest entry for each point, equal ones by smaller index, with the sum and the number
    of each entry's points.  ``points`` are in tree order."""
    places = tree_order(codebook, 1)
    tree, entries = Tree(points, LEAF), Tree(codebook[places], 1)
    codes, sums, counts = np.empty(len(points), np.int64), np.zeros_like(codebook), np.zeros(len(codebook), np.int64)
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs that can still hold a nearest entry, by node
    for level in range(max(tree.depth, entries.depth) + 1):
        own, theirs = min(level, tree.depth), min(level, entries.depth)
        low, high, below, above = tree.low[own][node], tree.high[own][node], entries.low[theirs][other], entries.high[theirs][other]
        least = (np.maximum(0, np.maximum(low - above, below - high)) ** 2).sum(axis=1)
        most = (np.maximum(high - below, above - low) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        pairs = np.diff(first, append=len(node))
        left = least <= np.repeat(np.minimum.reduceat(most, first), pairs)
        single = np.repeat(np.add.reduceat(left.astype(int), first), pairs) == 1
        single &= entries.lengths[theirs][other] == 1
        whole, entry = node[left & single], places[entries.starts[theirs][other[left & single]]]
        lengths = tree.lengths[own][whole]
        np.add.at(sums, entry, tree.sums[own][whole])
        np.add.at(counts, entry, lengths)
        codes[members(tree.starts[own][whole], lengths)] = np.repeat(entry, lengths)
        node, other = node[left & ~single], other[left & ~single]
        if not len(node):
            return codes, sums, counts
        if level < max(tree.depth, entries.depth):
            halves = lambda x, divided: np.stack([2 * x, 2 * x + 1]) if divided else x[None]
            node, other = np.broadcast_arrays(halves(node, own < tree.depth)[:, None], halves(other, theirs < entries.depth)[None])
            order = np.argsort(node, axis=None, kind="stable")
            node, other = node.ravel()[order], other.ravel()[order]
    unsure = np.unique(node)
    rest = members(tree.starts[-1][unsure], tree.lengths[-1][unsure])
    # Squared distances without the point's own square, which is the same for all entries.
    codes[rest] = ((codebook**2).sum(axis=1) - 2 * points[rest] @ codebook.T).argmin(axis=1)
    np.add.at(sums, codes[rest], points[rest])
    np.add.at(counts, codes[rest], 1)
    return codes, sums, counts


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, as (id, label, codes, error), and the codebooks: (part, entry, component).

    A component x counts as floor(scale * x), and vectors are cut into equal consecutive ``parts``.  The
    codebooks start as the parts of the vectors with the smallest ids.  In every round each part takes the
    nearest entry, equal ones by smaller index, and an entry becomes the mean of its parts, rounded down;
    unused entries stay.  ``codes`` are the final entries and ``error`` is their squared distance.

    Null vectors and those with a null or non-finite component are left out.  Repeated rows all count.
    Vectors are padded with zeros to the longest one's length and to a multiple of ``parts``.  With fewer
    vectors than ``entries``, codebooks are as small; without any, they are empty.  Squared
    distances must stay below 2^62."""
    usable = vectors.where(is_finite(vector_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )
    width = -(-(usable.agg(F.max(F.size("v"))).first()[0] or 0) // parts) * parts or parts
    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of vectors with the order and the sorted members of each part's tree."""
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = pa.Table.from_batches([batch.slice(at, BLOCK)])
                points = matrices(block["v"], width=width)[0].reshape(len(block), parts, -1)
                orders = [tree_order(points[:, p], LEAF) for p in range(parts)]
                held = np.stack([points[order, p] for p, order in enumerate(orders)])
                yield pa.RecordBatch.from_pydict(
                    {"ids": [block["id"].to_pylist()], "labels": [block["label"].to_pylist()],
                     "orders": [np.stack(orders).astype("<i4").tobytes()], "points": [held.astype("<i8").tobytes()]}, blocks_schema
                )

    schema = f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, orders binary, points binary"
    blocks_schema = vectors.sparkSession.createDataFrame([], schema).toArrow().schema
    blocks = usable.mapInArrow(planted, schema).checkpoint()
    first = usable.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").toArrow()["v"]
    size = width // parts
    codebooks = matrices(first, width=width)[0].reshape(len(first), parts, size).transpose(1, 0, 2).astype(np.int64)

    def assigned(points: bytes, books: np.ndarray) -> Iterator[tuple[np.ndarray, tuple]]:
        held = np.frombuffer(points, "<i8").reshape(parts, -1, size)
        return ((held[p], nearest_entries(held[p], books[p])) for p in range(parts))

    for _ in range(rounds if len(first) else 0):

        def tallied(batches: Iterator[pd.DataFrame], books: np.ndarray = codebooks) -> Iterator[pd.DataFrame]:
            total = np.zeros((parts, books.shape[1], size + 1), np.int64)
            for batch in batches:
                for points in batch["points"]:
                    for p, (_, (_, sums, counts)) in enumerate(assigned(points, books)):
                        total[p] += np.column_stack([sums, counts])
            yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

        summed = blocks.select("points").mapInPandas(tallied, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        total = summed.sort_values("place")["total"].to_numpy().reshape(parts, -1, size + 1)
        counts = total[:, :, -1:]
        codebooks = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks)

    def coded(batches: Iterator[pd.DataFrame], books: np.ndarray = codebooks) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, orders, points in batch.itertuples(index=False):
                codes, errors = np.empty((len(ids), parts), np.int32), np.zeros(len(ids), np.int64)
                for p, (order, (held, (own, _, _))) in enumerate(zip(np.frombuffer(orders, "<i4").reshape(parts, -1), assigned(points, books))):
                    codes[order, p] = own
                    errors[order] += ((held - books[p][own]) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": ids, "label": labels, "codes": list(codes), "error": errors})

    out = blocks.mapInPandas(coded, f"id {kinds['id']}, label {kinds['label']}, codes array<int>, error long")
    return out.withColumnsRenamed({"id": id_col, "label": label_col}), codebooks


def code_digests(vectors: DataFrame) -> DataFrame:
    """Codes of the vectors of (vec_id, embedding, label) as hex digits, each label's total error, and a
    digest of the codebooks, to verify a compression."""
    codes, codebooks = compress_vectors(vectors)
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("its_label")), "left").select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
