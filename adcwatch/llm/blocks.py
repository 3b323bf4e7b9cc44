"""Vectors as matrices, and every asking vector against every stored one in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of one side's vectors that meet in a task.
BLOCK_BYTES = 32 << 20


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrices(*vectors: pa.ChunkedArray, width: int = 0) -> list[np.ndarray]:
    """Each column of vectors as the rows of a matrix, padded with zeros to the longest vector's length or to ``width``."""
    columns = [v.combine_chunks() for v in vectors]
    sizes = [c.value_lengths().to_numpy(zero_copy_only=False) for c in columns]
    width = max(width, *(s.max(initial=0) for s in sizes))
    filled = []
    for column, size in zip(columns, sizes):
        flat = column.flatten().to_numpy(zero_copy_only=False)
        rows = np.zeros((len(size), width), flat.dtype)
        rows[np.arange(width) < size[:, None]] = flat
        filled.append(rows)
    return filled


def compare_in_blocks(
    asking: DataFrame, stored: DataFrame, compare: Callable[[pa.Table, pa.Table], pd.DataFrame | None], schema: str, vector_col: str = "v"
) -> DataFrame:
    """``compare`` applied to every pair of an asking and a stored block; both sides have a unique ``id``.

    Rows fall into blocks by their id's hash, so equal vectors spread.  A row is sent once to each
    block of the other side, and every pair of blocks is a partition of its own.  Small tables are cut
    further, until there is a pair for every core."""
    asks, stores, width = asking.count(), stored.count(), stored.agg(F.max(F.size(vector_col))).first()[0] or 1
    per_block = max(1, BLOCK_BYTES // (8 * width))
    across = asks // per_block + 1
    cores = stored.sparkSession.sparkContext.defaultParallelism
    down = max(stores // per_block + 1, min(stores // 1024 + 1, -(-cores // across)))

    def placed(rows: DataFrame, own: int, pairs: Callable[[str], str]):
        rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"))
        return rows.withColumn("pair", F.explode(F.expr(pairs("block")))).drop("block").repartitionById(across * down, "pair").groupBy("pair")

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = compare(left, right) if len(left) and len(right) else None
        return empty if found is None else pa.Table.from_pandas(found, empty.schema, preserve_index=False)

    empty = stored.sparkSession.createDataFrame([], schema).toArrow()
    left = placed(asking, across, lambda b: f"sequence({b} * {down}, {b} * {down} + {down - 1})")
    right = placed(stored, down, lambda b: f"sequence({b}, {b} + {(across - 1) * down}, {down})")
    return left.cogroup(right).applyInArrow(compared, schema)


class Best:
    """The k best rows of every group, by score and then by smaller id; the best of several parts merge alike."""

    def __init__(self, groups: list[str], k: int):
        self.groups, self.k, self.found, self.size = groups, k, [], 0

    def add(self, **columns: np.ndarray) -> None:
        self.found.append(pd.DataFrame(columns))
        self.size += len(self.found[-1])
        if self.size > 1_000_000:
            self.found = [self.merged()]
            self.size = len(self.found[0]) // 2  # so that merging pays off before the next one

    def merged(self) -> pd.DataFrame | None:
        if not self.found:
            return None
        rows = pd.concat(self.found).sort_values(["score", "id"], ascending=[False, True])
        return rows.groupby(self.groups).head(self.k)


def best_rows(rows: DataFrame, groups: list[str], k: int) -> DataFrame:
    """The k best rows of every group over all blocks, with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
