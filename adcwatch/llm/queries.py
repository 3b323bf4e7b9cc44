"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Tokenising jobs take the tokenizer file from the folder that TOKENIZER_DIR names unless they are given
another path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcwatch.llm import bpe, codes, embeddings, licences, minhash, packing, perplexity, pivots, quality_rules, sharding, urls


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that reviewers labelled as good."""
    return _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text, to verify a tokenisation."""
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file())
    return bpe.encoding_digests(encoded)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition measures of every document and whether it is worth keeping."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is worth keeping."""
    return perplexity.judge_perplexity(_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group and whether it is the one to keep."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.cut_documents(_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file())
    return packing.pack_pieces(pieces)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates and their group."""
    return embeddings.similar_vectors(_table(spark, tables_dir, "embeddings"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as eight codebook entries, with what the compression loses."""
    return codes.code_digests(_table(spark, tables_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth id, to judge an index before it serves searches."""
    return pivots.nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard from 0 to 39 and a place in it for every document, clustered by source, language and size."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licences.scan_licences(_table(spark, tables_dir, "documents"))
