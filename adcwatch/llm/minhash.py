"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of minhash groups are computed per document; every pair of a left and a
right group is a table key.  So BANDS squared tables cost only 2 * BANDS groups of minhashes.  A key
can be shared only where its left and its right group are shared, so keys are formed for those
groups alone.  Documents that share a table key are compared on their full shingle sets.

With groups of 3 minhashes and 12 bands on each side, two documents of similarity 0.75 share a key
with probability 0.997, of 0.8 with 0.9996, and of 0.1 with 0.0001.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.llm.components import connected_components

WORDS = 5
SIMILARITY = 75  # per cent
BANDS, WIDTH = 12, 3
_numbers = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 2 * BANDS * WIDTH + WORDS + WIDTH, np.uint64) * 2 + 1
HASHES, _numbers = _numbers[: 2 * BANDS * WIDTH, None], _numbers[2 * BANDS * WIDTH :]
PLACES, MIX = _numbers[:WORDS], _numbers[WORDS:]


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased.  A text with fewer
    words than a shingle has its whole word sequence as one; without words the set is empty."""
    words = (text or b"").lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    total = hashed[:n] * PLACES[0]
    for i in range(1, WORDS):
        total += hashed[i : i + n] * PLACES[i]
    total ^= total >> np.uint64(29)
    return np.unique(total * MIX[0])


def group_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each group of minhashes: the left collection's, then the right one's."""
    least = np.full(len(HASHES), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(least, ((part ^ (part >> np.uint64(32))) * HASHES).min(axis=1), out=least)
    return (least.reshape(-1, WIDTH) * MIX[:WIDTH]).sum(axis=1, dtype=np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingle_set(t) for t in part["text"].to_pylist()]
            groups = [group_keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(map(len, sets), pa.int64()), pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()), pa.array(groups, pa.list_(pa.int64()))],
                ["id", "n", "set_key", "groups"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingle_set(t).view(np.int64) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key at least two different ids hold."""
    ends = rows.groupBy(*keys).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    return rows.join(ends.select(*keys), keys, "left_semi")


def _meeting_points(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members' rows with a ``token`` each: the shingles by which similar sets find each other.

    With every set ordered from its rarest shingle to its most frequent one, the first shingle that two
    similar sets share has all their other common ones behind it.  So only shingles with enough of
    the set from there on (``rest``) count, and a set made up largely of its own shingles has none."""
    tokens = members.join(sets, "id").select(*members.columns, F.explode("shingles").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    frequent = F.sort_array(F.collect_list(F.struct("held", "token")), asc=False)
    ordered = tokens.join(shared, "token").groupBy(*members.columns).agg(frequent.alias("frequent"))
    least = F.ceil(F.col("n") * SIMILARITY / 100).cast("int")
    found = ordered.select(*members.columns, least.alias("least"), F.posexplode(F.slice("frequent", least, F.size("frequent"))).alias("at", "x"))
    return found.select(*members.columns, (F.col("least") + F.col("at")).alias("rest"), "x.token")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.where(common * 100 >= union * SIMILARITY).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept): near-duplicate groups as connected components of the
    links between documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    ``component_id`` is the smallest id in the group and ``kept`` marks that document.  Null, empty
    and blank texts have no shingles and link with nothing.  Equal shingle sets are one class,
    compared once.  Rows that repeat an id give a row each and share its group.  A row with a
    null id links with nothing; its component is null and it is kept."""
    ids = F.col(id_col)
    texts = docs.select(ids.alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(_signatures, f"id {kind}, n long, set_key binary, groups array<long>").checkpoint()
    held = signed.where("n > 0 AND id IS NOT NULL")
    classes = held.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("groups").alias("groups"))

    groups = _shared(classes.select("id", "n", F.posexplode("groups").alias("band", "value")), ["band", "value"])
    key = F.xxhash64("band", "value")
    left = groups.where(F.col("band") < BANDS).select("id", "n", key.alias("l"))
    right = groups.where(F.col("band") >= BANDS).select("id", key.alias("r"))
    tables = left.join(right, "id").select("id", "n", F.xxhash64("l", "r").alias("key")).distinct()
    tables = _shared(tables, ["key"]).checkpoint()

    members = tables.select("id").distinct()
    sets = texts.join(members, "id", "left_semi").mapInArrow(_sets, f"id {kind}, shingles array<long>")
    unique = held.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1").isEmpty()
    sets = (sets if unique else sets.distinct()).checkpoint()  # whole sets are shuffled only where an id has several

    # First every member against two members of each table, which joins most groups ...
    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * SIMILARITY
    smallest, mixed = (F.min(F.struct(x.alias("order"), "id", "n")) for x in (F.lit(0).cast("long"), F.xxhash64("id")))
    hubs = tables.groupBy("key").agg(F.array(smallest, mixed).alias("hubs"))
    hubs = hubs.select("key", F.explode("hubs").alias("hub")).select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("m"))
    near = tables.join(hubs, "key").where(F.col("id") != F.col("hub")).where(alike)
    tried = near.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct().checkpoint()
    links = _linked(tried, sets).checkpoint()
    parts = connected_components(links)

    # ... then, where a table still holds several groups, members of different groups.
    placed = tables.join(parts, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("key", "part").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = placed.join(largest, "key").groupBy("id", "n", "part").agg(F.bool_or(F.col("part") != F.col("main")).alias("outside")).checkpoint()
    met = _meeting_points(apart, sets).checkpoint()
    others = met.select("token", F.col("id").alias("other"), F.col("n").alias("m"), F.col("part").alias("other_part"), F.col("rest").alias("other_rest"))
    enough = F.least("rest", "other_rest") * (100 + SIMILARITY) >= (F.col("n") + F.col("m")) * SIMILARITY
    cross = met.where("outside").join(others, "token").where("part <> other_part").where(enough)
    untried = cross.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    late = _linked(untried, sets).checkpoint()
    if not late.isEmpty():  # the groups found so far are stars around their smallest id, which take fewer passes
        parts = connected_components(parts.toDF("a", "b").union(late))

    found = classes.select("set_key", "id").join(parts, "id", "left")
    found = found.select("set_key", F.coalesce("component", "id").alias("component"))
    found = signed.join(found, "set_key", "left")
    own = F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept")
    )
