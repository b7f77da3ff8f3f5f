"""From raw documents to token files, in five stages.

Documents that fail the quality rules go; of each group of near-duplicates one
stays; documents that contain benchmark items go; the sources are mixed to
their target weights, which may repeat documents; and the mix is written as
token files.  Each stage is stored before the next one reads it, so a lost
executor never sets the job back further than one stage.

Ids may be null or repeated: rows are told apart by id and text together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm import decontaminate, mixing, quality_rules, queries, simhash
from marquee.llm.tables import stored, table


def _rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``document``, so that no name of its columns
    clashes with one that a stage adds, and a ``key`` that is never null and
    equal for rows with the same id and text."""
    return docs.select(F.struct("*").alias("document"), mixing.row_key().alias("key"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that meet the base rules and the current policy."""
    rows = quality_rules.ledger(_rows(docs), "document.text")
    return rows.where(quality_rules.passes("base") & quality_rules.passes()).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group, one without an id only
    if none has one.  Different texts under one id, or without an id, all stay."""
    rows = _rows(docs)
    groups = simhash.near_duplicates(rows, "key", "document.text").select(F.col("id").alias("key"), "component").dropDuplicates(["key"])
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "key")
    first = rows.select("key", order.alias("order")).join(groups, "key").groupBy("component").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a benchmark item."""
    rows = _rows(docs).withColumnRenamed("key", "doc_id")
    return decontaminate.without_benchmark(rows, table(spark, folder, "benchmark"), text="document.text").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents, shard after shard; some appear more than once."""
    return mixing.mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, in the order in which it was stored; returns
    what they hold."""
    return queries.token_digests(docs, order=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
