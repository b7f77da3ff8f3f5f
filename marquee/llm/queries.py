"""Corpus jobs over a folder of tables.

Each function takes the session and the folder, reads whole tables, applies
one operator of this package to all rows and returns one row per document,
page or match.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm import (
    decontaminate,
    divergence,
    html_text,
    language,
    line_quality,
    mixing,
    quality_rules,
    repeated_text,
    secrets,
    simhash,
    token_files,
)
from marquee.llm.tables import stored, table


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(1))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  Documents of fold 2 of 4 are held out
    from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    profiles = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), simhash.hex_digits("fingerprint").alias("fingerprint"), F.col("component").alias("component_id")
    )


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read back each document's
    place, length and checksum."""
    return token_digests(table(spark, folder, "documents"))


def token_digests(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write a token store and describe what it holds."""
    store = token_files.write_tokens(docs, tokenizer_path(), order=order)
    return token_files.map_documents(docs.sparkSession, store, lambda ids: (zlib.crc32(ids),), "ids_crc32 long")


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    sizes = stored(mixing.word_counts(table(spark, folder, "documents")), "mix")
    plan = mixing.plan_mix(sizes)
    mixed = mixing.mix(sizes, plan, key=F.col("key")).select("document.*")
    row = ["id", "key", "source", "size"]
    counted = sizes.select(*row, F.lit(1).alias("rows"), F.lit(0).alias("copies")).union(mixed.select(*row, F.lit(0), F.lit(1)))
    # Repeated rows are taken together, equally often.
    found = counted.groupBy(*row).agg(F.sum("rows").alias("rows"), F.sum("copies").alias("copies"))
    each = found.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    taken = each.withColumn("taken", (F.col("size") * F.col("copies") / F.col("rows")).cast("long"))
    shares = spark.createDataFrame([(s.source, s.size, float(s.target)) for s in plan], "name string, source_size long, target double")
    joined = taken.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("name")))
    return joined.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document.  Labels of fold 0 of 5 are held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = line_quality.learn(docs, table(spark, folder, "labels").where(~held_out))
    scored = line_quality.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    left = repeated_text.without_repeats(table(spark, folder, "documents"))
    return left.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    base = quality_rules.passes("base")
    measures = [f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select("doc_id", *measures, (~base).alias("base_failed"), (base & quality_rules.passes()).alias("kept"), "failed_rules")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document.  Each document counts as a repository of
    its source."""
    found = secrets.find_secrets(table(spark, folder, "documents"), repository="doc_id", owner="source")
    strict = F.filter("spans", lambda span: span.kind.isin(*secrets.STRICT))
    counts = [F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.STRICT]
    verdicts = [F.size(F.filter("spans", lambda span: span.verdict == verdict)).cast("long").alias(f"n_{verdict}") for verdict in ("live", "example")]
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(secrets.as_text(strict).cast("binary"), 256).alias("base_sha256"),
        secrets.as_text(F.col("spans")).alias("spans"),
        *verdicts,
    )


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit(table(spark, folder, "documents"))
