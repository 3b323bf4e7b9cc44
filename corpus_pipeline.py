"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that its predecessor kept.  Results are
written as Parquet in the shared folder and read again, which also cuts the lineage.  All stages but
the last return the columns of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcwatch.llm import minhash, packing, perplexity, quality_rules, queries
from adcwatch.operators.joins import broadcast_if_small
from adcwatch.session import new_work_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not rejected.  Ids are broadcast up to a counted million, so that texts stay in place."""
    return docs.join(broadcast_if_small(rejected.select("doc_id").checkpoint(), 1_000_000), "doc_id", "left_anti").select(docs.columns)


def keep_well_formed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-ridden documents."""
    judged = quality_rules.judge_quality(docs, queries.trusted_documents(spark, tables_dir), with_rows=True)
    return judged.where("kept").select("row.*")


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    judged = perplexity.judge_perplexity(docs, queries.trusted_documents(spark, tables_dir))
    return without(docs, judged.where("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = minhash.near_duplicates(docs)
    return without(docs, groups.where("NOT kept"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every piece of the remaining documents in training sequences."""
    return packing.pack_pieces(packing.cut_documents(docs, queries.tokenizer_file()))


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_fluent),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
