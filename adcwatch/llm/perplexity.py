"""Document quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters (UTF-16 units, four at a time,
packed into one long).  Characters keep the tables small next to the text and suit every language.
Counts, discounts and probabilities are tables that Spark shards by n-gram.  Texts are scored where they are
read: every task has the most frequent n-grams, a bounded number, and a join adds the few others that occur.
A document is kept if its perplexity stays below a bound taken from the quantiles of trusted documents in
its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.operators.joins import broadcast_if_small

ORDER = 4
#: Characters that a task counts or scores at a time.  Longer texts are cut into chunks.
BLOCK_CHARS = 2_000_000
#: At most so many n-grams, the most frequent ones, are sent to every task.
FREQUENT = 250_000
#: Up to so many trusted ids are sent to every task, so that texts stay in place.
BROADCAST_IDS = 1_000_000
#: Units of average trusted text that every document's mean is padded with, so that short ones don't swing.
PADDING = 200
#: The bound lies so many times the distance from the median to the 90th percentile above the median.
SPREAD = 8.0


def chunks(text: str, size: int) -> Iterator[bytes]:
    """A text's UTF-16 units in chunks of at most ``size``.  Each begins with the units before it that its first
    n-gram needs, which are zeros at the start of the text."""
    units = ("\0" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass")
    return (units[2 * at : 2 * (at + size + ORDER - 1)] for at in range(0, max(1, len(units) // 2 - ORDER + 1), size))


def grams_of(chunk: bytes) -> np.ndarray:
    """The n-grams of a chunk as longs, one for each unit of the text in it."""
    units = np.frombuffer(chunk, "<u2").astype(np.int64)
    n = len(units) - ORDER + 1
    packed = units[:n].copy()
    for i in range(1, ORDER):
        packed = (packed << 16) | units[i : i + n]
    return packed


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """About ``size`` n-grams at a time: the rows they come from without the text, the number of each n-gram's row,
    and the n-grams.  A text in several chunks has a row for each; ``copies`` is 1 in the first and else 0."""
    held, taken = [], 0

    def block():
        rows, grams = zip(*held)
        return pd.DataFrame(list(rows)), np.repeat(np.arange(len(held)), [len(g) for g in grams]), np.concatenate(grams)

    for b in batches:
        for row in b.to_dict("records"):
            for number, chunk in enumerate(chunks(row.pop("text"), size)):
                held.append((row | {"copies": int(number == 0)}, grams_of(chunk)))
                taken += len(held[-1][1]) + 100  # a row takes memory too
                if taken > size:
                    yield block()
                    held, taken = [], 0
    if held:
        yield block()


def _count(rows: pd.DataFrame, whose: np.ndarray, grams: np.ndarray) -> pd.DataFrame:
    """Distinct n-grams with how often they occur in trusted texts and in all."""
    codes, distinct = pd.factorize(grams)
    trusted = np.bincount(codes[rows["trusted"].to_numpy(bool)[whose]], minlength=len(distinct))
    return pd.DataFrame({"gram": distinct, "n": trusted, "seen": np.bincount(codes, minlength=len(distinct))})


def _score(rows: pd.DataFrame, whose: np.ndarray, grams: np.ndarray, known: np.ndarray, logs: np.ndarray) -> pd.DataFrame:
    """Each row's length and log probability by the ``known`` n-grams, and a row for each other n-gram in it."""
    codes, distinct = pd.factorize(grams)
    at = np.searchsorted(known, distinct)
    found = (at < len(known) - 1) & (known[at] == distinct)
    sums = np.bincount(whose, np.where(found, logs[at], 0.0)[codes], len(rows))
    scored = rows.assign(n_units=np.bincount(whose, minlength=len(rows)), log_p=sums, gram=None)
    other = ~found[codes]
    asked = rows.iloc[whose[other]].assign(copies=0, n_units=0, log_p=0.0, gram=grams[other])
    return pd.concat([scored.astype({"gram": "Int64"}), asked.astype({"gram": "Int64"})])


def _discounts(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    c = counts.agg(*[F.count_if(F.col("n") == i).cast("double").alias(f"n{i}") for i in (1, 2, 3, 4)])
    y = "coalesce(try_divide(n1, n1 + 2 * n2), 0.5D)"
    discount = "greatest(0.1D, least({0} - 0.05D, coalesce({0} - ({0} + 1) * {1} * try_divide(n{2}, n{0}), 0.5D)))"
    return c.selectExpr(*[f"{discount.format(i, y, i + 1)} AS d{i}" for i in (1, 2, 3)])


def _probabilities(wanted: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """(gram, p) for the distinct ``wanted`` n-grams of this order.

    ``counts`` are occurrences at the top order and, below it, numbers of distinct left neighbours."""
    mask = (1 << 16 * (order - 1)) - 1
    suffix = F.col("gram").bitwiseAND(F.lit(mask).cast("long"))
    if order > 1:
        below = _probabilities(wanted.select(suffix.alias("gram")).distinct(), counts.groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")), order - 1)
    else:
        below = None
    discounted = counts.crossJoin(F.broadcast(_discounts(counts)))  # one row
    discounted = discounted.selectExpr("gram", "n", "CASE n WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END AS d")
    context = F.shiftrightunsigned("gram", 16)
    contexts = discounted.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum("d").alias("freed"))
    rows = wanted.withColumn("context", context).withColumn("suffix", suffix)
    rows = rows.join(discounted, "gram", "left").join(contexts, "context", "left")
    if below is None:
        rows = rows.withColumn("q", F.lit(1.0 / 65536))
    else:
        rows = rows.join(below.toDF("suffix", "q"), "suffix")
    return rows.selectExpr("gram", "CASE WHEN total IS NULL THEN q ELSE (coalesce(n - d, 0) + freed * q) / total END AS p")


def _most_frequent(tally: DataFrame, model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` n-grams in ascending order, closed by the largest long, and their log probabilities."""
    level = F.floor(F.log2("seen") * 8)
    least, total = None, 0
    for r in tally.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some hundred rows
        total += r["count"]
        if total > most:
            break
        least = r["level"]
    top = model.join(tally.where(level >= F.lit(least)).select("gram"), "gram").toArrow()
    grams, logs = (top[c].to_numpy() for c in ("gram", "log_p"))
    order = np.argsort(grams)
    return np.append(grams[order], np.iinfo(np.int64).max), np.append(logs[order], 0.0)


def judge_perplexity(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(id, lang, n_units, perplexity, bound, kept) for every document.

    ``trusted`` holds the ids of trusted documents; the model counts all of their texts.  Null and
    empty texts have no units and the average perplexity, and are kept.  A null language is a language
    of its own.  A language without trusted documents takes the bound of all trusted documents; with
    none at all every document is kept.  Repeated rows get equal results."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ids = trusted.select(F.col(id_col).alias("id")).distinct()
    size = BLOCK_CHARS

    flagged = rows.join(broadcast_if_small(ids.withColumn("trusted", F.lit(True)), BROADCAST_IDS), "id", "left")
    flagged = flagged.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counted = flagged.mapInPandas(lambda bs: (_count(*b) for b in _blocks(bs, size)), "gram long, n long, seen long")
    tally = counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")).checkpoint()
    model = _probabilities(tally.select("gram"), tally.select("gram", "n").where("n > 0"), ORDER).select("gram", F.log("p").alias("log_p")).checkpoint()

    top = _most_frequent(tally, model, FREQUENT)
    schema = f"id {kind}, lang string, key long, copies long, n_units long, log_p double, gram long"
    parts = rows.withColumn("key", F.xxhash64("text")).mapInPandas(lambda bs: (_score(*b, *top) for b in _blocks(bs, size)), schema)
    # Rows that ask for no n-gram are spread by their id, as nulls would meet in one task.
    parts = parts.withColumn("at", F.coalesce("gram", F.xxhash64("id"))).join(model.toDF("at", "other"), "at", "left")
    log_p = F.col("log_p") + F.when(F.col("gram").isNotNull(), F.col("other")).otherwise(0.0)
    # Repeated rows add up and are told apart again.
    whole = parts.groupBy("id", "lang", "key").agg(F.sum("n_units").alias("n"), F.sum(log_p).alias("p"), F.sum("copies").alias("copies"))
    scored = whole.selectExpr("id", "lang", "n div copies AS n_units", "p / copies AS log_p", "explode(sequence(1, copies))").drop("col").checkpoint()

    known = scored.join(ids, "id", "left_semi").where("n_units > 0")
    average = F.coalesce(known.agg(F.sum("log_p") / F.sum("n_units")).scalar(), F.lit(0.0))
    padded = -(F.col("log_p") + average * PADDING) / (F.col("n_units") + PADDING)
    bound = F.expr(f"q[0] + {SPREAD} * greatest(q[1] - q[0], 0.01)")
    quantiles = F.percentile_approx(padded, [0.5, 0.9], 10_000).alias("q")
    by_lang = known.groupBy("lang").agg(quantiles).select("lang", bound.alias("own"))
    overall = known.agg(quantiles).select(bound.alias("bound")).scalar()
    judged = scored.join(broadcast_if_small(by_lang), "lang", "left").select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), "n_units", F.exp(padded).alias("perplexity"), F.exp(F.coalesce("own", overall)).alias("bound")
    )
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("bound"), F.lit(True)))
