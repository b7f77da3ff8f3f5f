"""Find benchmark items inside documents.

An item is contained in a document if at least ``threshold`` of the item's
distinct five-word shingles occur in it.  The search uses MinHash sketches of
the items, one length of sketch for each size class: of an item with ``n``
shingles at most ``(1 - threshold) * n`` may be missing, so if the sketch keeps
one more than that of its smallest hashes, a document that contains the item
holds at least one of them, however long the document is.  Every candidate is
then verified by its shingles themselves.

Texts are compared in lower case, by words between white space.  An item or
document of fewer than five words is one shingle.  Null and empty items match
nothing.  Documents with a null id cannot be reported.  Repeated rows report
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.tables import WINDOW, small_side, stored, with_window_hashes, words

THRESHOLD = 0.8


def _hashed(rows: DataFrame) -> DataFrame:
    """Add ``hashes``, those of the distinct shingles of column ``words``."""
    hashed = with_window_hashes(rows, "words", "hashes")
    whole = F.when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<long>"))
    return hashed.withColumn("hashes", F.when(F.size("words") < WINDOW, whole).otherwise(F.array_distinct("hashes")))


def _shingles(column: str) -> Column:
    """The distinct shingles of an array of words, as text."""
    last = F.greatest(F.size(column) - (WINDOW - 1), F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.array_join(F.slice(column, at, WINDOW), " ")))


def sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``item_id`` and ``hash`` for every hash in an item's sketch.  ``items``
    has ``item_id`` and ``words``."""
    hashed = _hashed(items).where(F.size("words") > 0)
    # Items of 2^k to 2^(k+1) - 1 shingles share the sketch length of the longest.
    longest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    length = (F.floor(F.round((1 - threshold) * longest, 6)) + 1).cast("int")
    return hashed.select("item_id", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), length)).alias("hash"))


def contained_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document and item it contains: ``doc_id``, ``item_id``,
    ``n_shingles`` of the item, how many are ``n_shared``, and the
    ``containment``.  ``benchmark`` has ``item_id`` and ``text``."""
    items = benchmark.select("item_id", words(F.lower("text")).alias("words")).where(F.size("words") > 0).distinct()
    sketch = small_side(stored(sketches(items, threshold), "benchmark"))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    rows = _hashed(texts.select("doc_id", words(F.lower("text")).alias("words")))
    # A plain explode would first filter by the size of the array, and make
    # every hash once more for that.
    met = rows.select("doc_id", F.explode_outer("hashes").alias("hash")).join(sketch, "hash")
    candidates = small_side(stored(met.select("doc_id", "item_id").distinct(), "benchmark"))
    asked = items.select("item_id", _shingles("words").alias("item_shingles"))
    pairs = texts.join(candidates, "doc_id").select("doc_id", "item_id", words(F.lower("text")).alias("words"))
    shared = pairs.join(asked, "item_id").select(
        "doc_id",
        "item_id",
        F.size("item_shingles").alias("n_shingles"),
        F.size(F.array_intersect("item_shingles", _shingles("words"))).alias("n_shared"),
    )
    # Different texts may have the same id; the one that shares most counts.
    # Merging them first also keeps the filter from moving down into the
    # shingles, where it would split every text many times over.
    best = F.max(F.struct((F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shared", "n_shingles"))
    found = shared.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment"
    )
    return found.where(F.col("containment") >= threshold)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    leaked = stored(contained_items(docs, benchmark, threshold, text=text).select("doc_id").distinct(), "benchmark")
    return docs.join(small_side(leaked), "doc_id", "left_anti").select(*docs.columns)
