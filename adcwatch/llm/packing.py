"""Pack tokenised documents into training sequences of fixed capacity, with as few as possible.

A grouping genetic algorithm works on bins, not on items.  A crossover injects well-filled bins of one
solution into another, drops the bins that held the same pieces, and best-fits the displaced pieces
into the gaps.  Pieces are dealt at random into blocks of bounded size; several islands evolve each
block in parallel Spark tasks, and between epochs every island takes in its neighbours' best solutions.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcwatch.llm.bpe import PIECES, BytePairVocabulary, load_encoder

CAPACITY = 2048
BLOCK_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CROSSOVERS = 8

Bins = list[list[int]]


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A compiled encoder for a byte-level BPE tokenizer file, shared by all tasks of a Python worker.

    It merges in the order of the ids, so the file must number its tokens in the order of its merges."""
    vocabulary = BytePairVocabulary(path)
    if vocabulary.merged != sorted(vocabulary.merged):
        raise RuntimeError(f"{path} does not number its tokens in the order of its merges")
    return tiktoken.Encoding(path, pat_str=PIECES.pattern, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


def token_bytes(text: str | None, tokenizer: str) -> bytes:
    """A text's ids as little-endian 32-bit integers."""
    try:
        return load_encoding(tokenizer).encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
    except ValueError:  # a run of blanks too long for the compiled pattern; the other encoder has no such bound
        return load_encoder(tokenizer)[1].encode(text)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, append ``end_id`` and cut only what exceeds ``capacity``.

    One row per piece: id, piece (from 0), start, length and ids_crc32, the CRC-32 of its ids as
    little-endian 32-bit integers.  The first piece takes the remainder, the others are full.  A
    null or empty text is a single ``end_id``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = end_id.to_bytes(4, "little")
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = token_bytes(text, tokenizer) + last
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    out.append((key, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def best_fit(bins: Bins, fills: list[int], items: list[int], lengths: list[int], capacity: int) -> None:
    """Put each item, longest first, into the bin with the least room that still holds it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for b, fill in enumerate(fills):
        by_room[capacity - fill].append(b)
        rooms |= 1 << (capacity - fill)
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(item)
        else:
            room, b = capacity, len(bins)
            bins.append([item])
            fills.append(0)
        fills[b] = capacity - room + need
        by_room[room - need].append(b)
        rooms |= 1 << (room - need)


def crossover(base: Bins, donor: Bins, lengths: list[int], capacity: int, chance: random.Random) -> Bins:
    fill = lambda b: sum(map(lengths.__getitem__, b))
    injected = [b for b in donor if fill(b) >= 0.995 * capacity and chance.random() < 0.5]
    taken = {i for b in injected for i in b}
    bins, loose = list(injected), []
    for b in base:
        if taken.isdisjoint(b) and (fill(b) >= 0.98 * capacity or chance.random() < 0.3):
            bins.append(b)
        else:
            loose += [i for i in b if i not in taken]
    bins = [list(b) for b in bins]
    best_fit(bins, list(map(fill, bins)), loose, lengths, capacity)
    return bins


def quality(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones: smaller is better."""
    return len(bins), -sum(sum(map(lengths.__getitem__, b)) ** 2 for b in bins)


def evolve(lengths: list[int], elites: list[Bins], capacity: int, seed: int) -> Bins:
    """One epoch on one island: start from ``elites`` and return the best solution found."""
    chance = random.Random(seed)
    population = list(elites)
    while len(population) < POPULATION:
        bins: Bins = []
        items = list(range(len(lengths)))
        if population:  # a random start makes the next best-fit solution differ
            chance.shuffle(items)
            best_fit(bins, fills := [], items[: len(items) // 3], lengths, capacity)
            best_fit(bins, fills, items[len(items) // 3 :], lengths, capacity)
        else:
            best_fit(bins, [], items, lengths, capacity)
        population.append(bins)
    least = -(-sum(lengths) // capacity)
    population.sort(key=lambda s: quality(s, lengths))
    for _ in range(CROSSOVERS):
        if len(population[0]) == least:
            break
        base, donor = chance.sample(population, 2)
        population[-1] = crossover(base, donor, lengths, capacity, chance)
        population.sort(key=lambda s: quality(s, lengths))
    return population[0]


def _as_bins(numbers: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(numbers, default=-1) + 1)]
    for item, b in enumerate(numbers):
        bins[b].append(item)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset to pieces (id, piece, length <= capacity).

    Every sequence holds at most ``capacity`` tokens and its pieces lie in it without gaps.  An empty
    table gives an empty one; repeated rows are packed as pieces of their own."""

    def epoch(number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for row in batch.itertuples():
                    lengths = [int(x) for x in row.lengths]
                    best = evolve(lengths, [_as_bins([int(x) for x in e]) for e in row.elites], capacity, hash((row.block, row.island, number)))
                    numbers = [0] * len(lengths)
                    for b, items in enumerate(best):
                        for i in items:
                            numbers[i] = b
                    found.append((row.block, row.island, len(best), numbers))
                yield pd.DataFrame(found, columns=["block", "island", "n_bins", "bins"])

        return run

    pieces = pieces.checkpoint()
    blocks = F.pmod(F.xxhash64(id_col, "piece", "start"), F.lit(pieces.count() // BLOCK_PIECES + 1))
    members = pieces.columns
    held = pieces.groupBy(blocks.alias("block")).agg(F.sort_array(F.collect_list(F.struct("length", *[c for c in members if c != "length"]))).alias("pieces")).checkpoint()
    lengths = held.select("block", F.col("pieces.length").alias("lengths"))
    islands = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    state = islands.withColumn("elites", F.array().cast("array<array<int>>"))
    schema = "block long, island int, n_bins int, bins array<int>"
    for number in range(EPOCHS):
        spread = state.repartition("block", "island")
        found = spread.mapInPandas(epoch(number), schema).checkpoint()
        migrants = found.groupBy("block").agg(F.collect_list("bins").alias("elites"))  # one for each island
        state = islands.join(migrants, "block")
    best = found.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    placed = held.join(best, "block").select("block", F.explode(F.arrays_zip("pieces", "bins")).alias("x"))
    placed = placed.select("x.pieces.*", (F.shiftleft("block", 24) + F.col("x.bins")).alias("sequence_id"))
    # A sequence holds at most `capacity` pieces, so this window is small.
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_col, "piece").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("length").over(order) - F.col("length")
    return placed.select(*members, "sequence_id", before.alias("offset"))

