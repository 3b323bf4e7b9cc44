"""Hard negatives: vectors that resemble an anchor nearly as much as its positives do, under another label.

Components become integers, so that scores are exact.  Anchors and candidates meet in tiles, whose
inner products Strassen's recursion computes.  A first pass keeps each anchor's best vectors of its own
label, its positives.  Each positive's score opens a window of scores, and a second pass keeps the best
vectors of other labels inside it.  The best of a tile, of a block and of the whole table merge alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.llm.blocks import Best, best_rows, compare_in_blocks, is_finite, matrices

#: Anchors and candidates in a tile.
TILE = (256, 2048)
#: Products with a side of at most so many numbers are not divided further.
LEAF = 16
LEAST = np.iinfo(np.int64).min


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for int64 matrices by Strassen's seven half-sized products; odd sides get a row or
    column of zeros."""
    rows, inner, columns = *a.shape, len(b)
    if min(rows, inner, columns) <= LEAF:
        return a @ b.T
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, columns % 2), (0, inner % 2)))
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]  # quadrants of b.T
    both = inner_products(a11 + a22, b11 + b22)
    left = inner_products(a21 + a22, b11)
    right = inner_products(a11, b12 - b22)
    low = inner_products(a22, b21 - b11)
    high = inner_products(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + low - high + inner_products(a12 - a22, b21 + b22)
    out[:i, j:] = right + high
    out[i:, :j] = left + low
    out[i:, j:] = both - left + right + inner_products(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def tiles(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    for i in range(0, len(a), TILE[0]):
        for j in range(0, len(b), TILE[1]):
            here, there = slice(i, i + TILE[0]), slice(j, j + TILE[1])
            yield here, there, inner_products(a[here], b[there])


def leaders(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of every row's k highest allowed scores, and of all that equal the last of them."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, LEAST)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    return np.nonzero(allowed)


def mine_negatives(
    vectors: DataFrame,
    anchors: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that the
    SQL condition ``anchors`` names.

    A component x counts as floor(scale * x); a score is the inner product of two vectors.  An anchor's
    positives are its best ``positives`` other vectors of equal label.  A positive's negatives are the
    best ``negatives`` vectors of other labels whose score lies within ``window`` per cent of the
    positive's, bounds included.  Equal scores go by smaller id.  Scores must stay below 2^56.

    Rows without an id or a label, and vectors that are null or hold a null or non-finite component,
    take no part.  Of rows with the same id, the one with the smallest label and vector counts.
    Shorter vectors are padded with zeros.  Anchors without positives, and positives without
    negatives, give no rows."""
    usable = vectors.where(is_finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.expr(anchors).alias("asks"),
    )
    single = usable.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row"))
    rows = single.select("id", "row.*").checkpoint()
    asking, stored = rows.where("asks").drop("asks"), rows.drop("asks")
    low, high = window

    def labels_of(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Labels as numbers that are alike on both sides."""
        codes = pd.factorize(np.concatenate([left["label"].to_numpy(), right["label"].to_numpy()]))[0]
        return codes[: len(left)], codes[len(left) :]

    def same_label(left: pa.Table, right: pa.Table) -> pd.DataFrame | None:
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        a, b = matrices(left["v"], right["v"])
        here, there = (pd.Series(labels).groupby(labels).indices for labels in labels_of(left, right))
        best = Best(["anchor"], positives)
        for label in here.keys() & there.keys():
            i, j = here[label], there[label]
            for x, y, scores in tiles(a[i], b[j]):
                row, column = leaders(scores, ids[i[x], None] != others[j[y]], positives)
                best.add(anchor=ids[i[x]][row], id=others[j[y]][column], score=scores[row, column])
        return best.merged()

    def other_labels(left: pa.Table, right: pa.Table) -> pd.DataFrame | None:
        known = left["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(left)), known.value_lengths().to_numpy(zero_copy_only=False))
        positive, reached = (known.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("id", "score"))
        floor, ceiling = -(-low * reached // 100), high * reached // 100
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        labels, their_labels = labels_of(left, right)
        a, b = matrices(left["v"], right["v"])
        best = Best(["anchor", "positive"], negatives)
        for x, y, scores in tiles(a, b):
            pairs = slice(*np.searchsorted(owner, [x.start, x.stop]))
            anchor = owner[pairs]
            scores = scores[anchor - x.start]
            allowed = (scores >= floor[pairs, None]) & (scores <= ceiling[pairs, None]) & (labels[anchor, None] != their_labels[y])
            row, column = leaders(scores, allowed, negatives)
            best.add(anchor=ids[anchor[row]], positive=positive[pairs][row], reached=reached[pairs][row], id=others[y][column], score=scores[row, column])
        return best.merged()

    found = best_rows(compare_in_blocks(asking, stored, same_label, "anchor long, id long, score long"), ["anchor"], positives)
    known = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = asking.join(known, "id").checkpoint()
    schema = "anchor long, positive long, reached long, id long, score long"
    return best_rows(compare_in_blocks(asking, stored, other_labels, schema), ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("reached").alias("positive_score"), F.col("score").alias("negative_score"),
    )
