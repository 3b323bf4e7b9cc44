"""Nearest neighbours by a permutation index.

A few hundred vectors that lie far apart serve as pivots.  Every vector is represented by the order of
its nearest pivots.  A block of vectors keeps one posting list for each pivot: how early the pivot comes
in each vector's order.  A query reads the lists of its own nearest pivots, which give the footrule
distance between its order and every vector's.  The vectors with the smallest distances are ranked
again by their true inner product.

To find largest inner products rather than smallest angles, vectors get one more component that
makes all of them equally long.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.llm.blocks import best_rows, compare_in_blocks, is_finite, matrices

PIVOTS = 256
#: Vectors from which the pivots are chosen.
SAMPLE = 2048
#: Part of the pivots in a vector's order.
POSTED = 0.5
#: Ranked again: all vectors whose distance exceeds the k-th smallest in their block by at most this part
#: of the largest possible one.
MARGIN = 0.08


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Starting with the first vector, always the one least like those chosen so far."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        nearest[chosen[-1]] = np.inf
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over ``longest``, with a last component that brings their length to 1."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])


def postings(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A row for each pivot with its weight in every vector's order: most for the nearest pivot, 0 for
    those beyond the posted ones."""
    posted = max(1, int(len(pivots) * POSTED))
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :posted]
    weights = np.zeros((len(pivots), len(vectors)), np.int16)
    weights[order, np.arange(len(vectors))[:, None]] = np.arange(posted, 0, -1)
    return weights


def nearest_neighbours(vectors: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) with the ``k`` nearest found for each row that the SQL condition
    ``queries`` names: the other rows with the largest inner products, equal ones by smaller id.

    Every row is indexed, and every query meets every block of the index; only the pivots come from a
    sample of ``SAMPLE`` rows.  Rows without an id and vectors that are null or zero or hold a null or
    non-finite component take no part.  Of rows with the same id, the one with the smallest vector
    counts.  Shorter vectors are padded with zeros.  With ``k`` other rows or fewer, all are returned."""
    usable = vectors.where(is_finite(vector_col) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.expr(queries).alias("asks")
    )
    rows = usable.groupBy("id").agg(F.min(F.struct("v", "asks")).alias("row")).select("id", "row.*").checkpoint()
    # The ids are chosen first, so that no task offers a sample's worth of vectors.
    sampled = [r.id for r in rows.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest, width = rows.agg(F.sqrt(F.max(squares)), F.max(F.size("v"))).first()
    sample = matrices(rows.where(F.col("id").isin(sampled)).orderBy("id").select("v").toArrow()["v"], width=width or 0)[0]
    pivots = choose_pivots(equally_long(sample, longest)) if len(sample) else sample

    def search(left: pa.Table, right: pa.Table) -> pd.DataFrame:
        asked, stored = matrices(left["v"], right["v"], width=width)
        posted = postings(equally_long(stored, longest), pivots)
        wanted = postings(np.column_stack([asked, np.zeros(len(asked))]), pivots)
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        most = int(wanted[:, 0].sum())  # the weight that two equal orders share
        shared, lower, found = np.empty(len(others), np.int16), np.empty(len(others), np.int16), []
        for q, query in enumerate(asked):
            # The footrule distance is twice the weight that two orders do not share.
            shared[:] = 0
            for pivot in np.flatnonzero(wanted[:, q]):
                np.minimum(posted[pivot], wanted[pivot, q], out=lower)
                np.add(shared, lower, out=shared)
            shared[others == ids[q]] = -1
            edge = np.partition(shared, -k)[-k] if len(shared) > k else 0
            near = np.flatnonzero(shared >= max(0, edge - MARGIN * most))
            scores = (stored[near] * query).sum(axis=1)
            first = np.lexsort((others[near], -scores))[:k]
            found.append((np.full(len(first), ids[q]), others[near[first]], scores[first]))
        return pd.DataFrame(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*found)))))

    found = compare_in_blocks(rows.where("asks").select("id", "v"), rows.select("id", "v"), search, "query long, id long, score double")
    return best_rows(found, ["query"], k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
