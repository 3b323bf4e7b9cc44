"""Connected components of a link table, without bringing links or components to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task takes.  Small tables stay in few files, as every pass shuffles them several times.
LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is the smallest id
    reachable.  Ids that link only with themselves form their own component.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Links end as stars around each component's
    smallest id.  Minima are aggregated before they are joined back, so a node with very many
    links is never gathered in one task, and each pass is checkpointed."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state, size = None, edges.count()
    while True:
        tasks = size // LINKS_PER_TASK + 1
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        passed = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = passed.union(least).distinct().coalesce(tasks).checkpoint()
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            break
        state, size = mark, mark[0]
    ids = edges.union(edges.select("b", "b")).toDF("id", "component")
    selves = links.where("a = b").select("a", "b")
    return ids.union(selves).groupBy("id").agg(F.min("component").alias("component"))
