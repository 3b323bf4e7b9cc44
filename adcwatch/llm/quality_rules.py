"""Document quality rules: repetition and length measures, and a comparison of trusted text with
the raw corpus that works in any language.

Words and word pairs are hashed into a fixed number of buckets.  In each language, the bucket counts
of the trusted documents and of all documents give two multinomials; a document's score is the mean,
over its words and pairs, of the log-likelihood ratio between them.  Text full of symbols, capitals or
table marks that trusted text lacks scores lower than nearly every trusted document.

Trusted documents fall into two halves by their text, and every document is scored by the half it
does not belong to.  So trusted documents score like any others of their kind, and quantiles of their
scores are a fair bound for the rest.

Everything is SQL functions, and each document is judged within its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.operators.joins import broadcast_if_small

BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of a document's words that lie in repeated windows
#: Share of the total count that is spread evenly over all buckets, on both sides of a ratio.
PRIOR = 0.1
#: Quantile of the trusted documents' scores that a document must reach.
MIN_QUANTILE = 0.005
#: With fewer scored trusted documents, a language has no bound.
MIN_TRUSTED = 20
#: Ids of trusted documents that are sent to every executor, about 30 MB; beyond that, texts are shuffled to find them.
MAX_BROADCAST = 1_000_000

WORDS = r"array_remove(split(coalesce(text, ''), '[ \\t-\\r]+'), '')"
WORD_CHARS = r"length(regexp_replace(coalesce(text, ''), '[ \\t-\\r]+', ''))"
SYMBOLS = r"length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', ''))"
LINES = r"filter(split(coalesce(text, ''), '\n'), x -> x RLIKE '[^ \\t-\\r]')"
#: A hash for every three-word window, at the position of its first word.
WINDOWS = "IF(size(words) < 3, array(), transform(slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, words[i + 1], words[i + 2])))"
#: Windows sorted by hash, so that equal ones are neighbours; none if all differ.
SORTED = "IF(size(array_distinct(windows)) = size(windows), array(), sort_array(transform(windows, (h, i) -> struct(h, i))))"
REPEATED = "filter(sorted, (w, k) -> w.h <=> get(sorted, k - 1).h OR w.h <=> get(sorted, k + 1).h)"
REPEAT_WORDS = f"size(array_distinct(flatten(transform({REPEATED}, w -> array(w.i, w.i + 1, w.i + 2)))))"
#: The buckets of all words and of all pairs of neighbouring words.
FEATURES = f"""concat(
    transform(words, w -> int(pmod(xxhash64(w), {BUCKETS}))),
    transform(slice(words, 2, size(words)), (w, i) -> int(pmod(xxhash64(words[i], w), {BUCKETS}))))"""


HALF = "int(pmod(xxhash64(coalesce(text, '')), 2))"


def log_ratios(docs: DataFrame) -> DataFrame:
    """One row: ``langs``, the languages with trusted text, and ``ratios``, the log-likelihood ratios of
    trusted to all text for each language, half and bucket, in this order.

    ``docs`` has lang, text and trusted, which is 1 for trusted documents.  Counts cover every
    document.  The ratios for one half count the trusted documents of the other; they are null if it
    has none.  The size depends on the number of languages only."""
    features = docs.selectExpr("lang", f"IF(trusted = 1, {HALF}, NULL) AS half", f"{WORDS} AS words").selectExpr("lang", "half", f"explode({FEATURES}) AS bucket")
    counts = features.groupBy("lang", "bucket").agg(F.count("*").alias("raw"), F.count_if(F.col("half") == 1).alias("other0"), F.count_if(F.col("half") == 0).alias("other1")).checkpoint()
    langs = counts.groupBy("lang").agg(*[F.sum(c).alias(f"{c}_sum") for c in ("raw", "other0", "other1")]).where("other0_sum + other1_sum > 0")
    every = F.broadcast(langs).crossJoin(docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")))
    smoothed = f"(coalesce({{0}}, 0) / {{0}}_sum + {PRIOR / BUCKETS}D)"
    ratio = [f"float(IF({c}_sum = 0, NULL, ln({smoothed.format(c)} / {smoothed.format('raw')}))) AS {c}" for c in ("other0", "other1")]
    rows = every.join(counts, ["lang", "bucket"], "left").selectExpr("lang", "bucket", *ratio)
    by_lang = rows.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "other0", "other1"))).alias("b"))
    tables = by_lang.agg(F.sort_array(F.collect_list(F.struct("lang", F.expr("concat(b.other0, b.other1)").alias("ratios")))).alias("t"))
    return tables.selectExpr("t.lang AS langs", "flatten(t.ratios) AS ratios")


def judge_quality(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", with_rows: bool = False
) -> DataFrame:
    """Measures and verdict per document; ``with_rows`` adds the whole input row as a struct ``row``.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score,
    base_failed and kept.  A document fails the base rules with fewer than 50 words or with more than
    half of them in three-word windows that occur twice; it is kept if it passes and its score is not
    below the ``MIN_QUANTILE`` of the trusted documents that pass in its language.  ``trusted`` holds ids of
    trusted documents in a column of the same name.

    A null or empty text has no words, scores 0 and fails.  A null language is a language of its own.
    Repeated rows are judged one by one.  Where a language has no trusted text to compare with, the
    score is 0 and only the base rules decide; they also decide alone where fewer than ``MIN_TRUSTED``
    trusted documents have a score."""
    row = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if with_rows else []
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang")
    texts = docs.select(F.col(id_col).alias("id"), lang, F.col(text_col).cast("string").alias("text"), *row)
    ids = trusted.select(F.col(id_col).alias("id")).distinct().withColumn("trusted", F.lit(1)).checkpoint()
    texts = texts.join(broadcast_if_small(ids, MAX_BROADCAST), "id", "left")
    tables = log_ratios(texts).checkpoint()
    first = F.expr(f"(array_position(langs, lang) - 1) * {2 * BUCKETS} + {HALF} * {BUCKETS}")
    measured = (
        texts.withColumn("langs", tables.select("langs").scalar())
        .withColumn("first", first.cast("int"))
        .selectExpr(*[c for c in texts.columns if c != "text"], "first", f"{WORDS} AS words", f"bigint({WORD_CHARS}) AS word_chars", f"bigint({SYMBOLS}) AS n_symbols", f"{LINES} AS lines")
        .selectExpr("*", f"{WINDOWS} AS windows", f"{FEATURES} AS features")
        .selectExpr("*", f"{SORTED} AS sorted")
        .withColumn("ratios", tables.select("ratios").scalar())
        .selectExpr(
            *[c for c in texts.columns if c != "text"],
            "bigint(size(words)) AS n_words",
            "word_chars",
            "n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint({REPEAT_WORDS}) AS n_repeat_words",
            "IF(first < 0, NULL, aggregate(features, 0D, (total, b) -> total + ratios[first + b]) / greatest(size(features), 1)) AS score",
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)
    measured = measured.withColumn("base_failed", failed)
    slim = measured.drop("row").checkpoint()
    passed = slim.where("NOT base_failed AND score IS NOT NULL AND trusted = 1")
    bounds = passed.groupBy("lang").agg(F.percentile_approx("score", MIN_QUANTILE, 10_000).alias("bound"), F.count("*").alias("n")).where(F.col("n") >= MIN_TRUSTED)
    rows = (measured if with_rows else slim).join(F.broadcast(bounds.select("lang", "bound")), "lang", "left")
    # The always true term stops the optimizer from copying the measures into a caller's filter on `kept`,
    # where every word would compute them anew.
    once = F.monotonically_increasing_id() >= 0
    judged = rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= F.col("bound"), F.lit(True)) & once)
    return judged.withColumn("score", F.coalesce("score", F.lit(0.0))).drop("lang", "trusted", "bound").withColumnRenamed("id", id_col)
