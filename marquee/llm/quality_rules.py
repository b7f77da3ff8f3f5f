"""Quality rules kept in a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores each
document's measurements and one bit per failed rule, so a policy is only a
mask over those bits: a new policy version, or the effect of leaving one rule
out, needs no second look at the texts.

A null text has no words.  Rows are judged one by one, so repeated rows,
nulls in other columns and extra columns pass through unchanged; an empty
table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.tables import SPACES, WINDOW, with_window_hashes, words

SYMBOLS = "[#*$%&|<>]"

# A document fails a rule if the condition over its measurements holds.  The
# position in this list is the rule's bit, so new rules go to the end.
RULES = (
    ("few_words", lambda m: m.n_words < 10),
    ("repeated_words", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    ("many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    ("short_words", lambda m: m.word_chars < 2 * m.n_words),
    ("long_words", lambda m: m.word_chars > 15 * m.n_words),
    ("repeated_lines", lambda m: (m.n_dup_lines > 2) & (10 * m.n_dup_lines > 3 * m.n_lines)),
)

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2024-1": ("few_words", "repeated_words", "many_symbols"),
    "2024-2": tuple(name for name, _ in RULES),
}
CURRENT = "2024-2"


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``measures`` with the counts that the rules use.

    ``n_repeat_words`` counts the words inside windows of five words that
    occur at least twice in the document, the first occurrence included.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{name}`") for name in docs.columns]
    found = docs.select(
        *kept,
        words(F.col(text)).alias("_words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("_lines"),
        (F.size(F.split(value, SYMBOLS)) - 1).alias("_symbols"),
    )
    size = F.size("_words")
    hashed = with_window_hashes(found, "_words", "_windows")
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    ordered = hashed.withColumn(
        "_ordered",
        F.when(repeated, F.sort_array(F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))),
    )
    starts = F.filter(
        "_ordered",
        lambda entry, at: (entry.window == F.get("_ordered", at - 1).window) | (entry.window == F.get("_ordered", at + 1).window),
    )
    placed = ordered.withColumn("_starts", F.sort_array(F.transform(starts, lambda entry: entry["at"])))
    covered = F.aggregate(
        F.transform("_starts", lambda start, at: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", at + 1) - start, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, step: total + step,
    )
    measures = F.struct(
        size.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )
    # A filter on a plain column would be moved down and measure every text
    # many times over; it stops at the explosion of a single element.
    return placed.select(*kept, F.explode_outer(F.array(measures)).alias("measures"))


def failures(measures: str = "measures") -> Column:
    """One bit per rule that the measured document fails."""
    found = F.lit(0).cast("long")
    for bit, (_, rule) in enumerate(RULES):
        found = found.bitwiseOR(F.when(rule(F.col(measures)), F.lit(1 << bit)).otherwise(F.lit(0)))
    return found


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures`` and ``failed_rules`` to every document."""
    return measure(docs, text).withColumn("failed_rules", failures())


def passes(policy: str = CURRENT, failed: str = "failed_rules") -> Column:
    """Whether a ledger row meets ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of ``policy``: how many documents fail it, and how many
    the policy would keep in addition if it were left out."""
    mask = policy_mask(policy)
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    rules = [(bit, name) for bit, (name, _) in enumerate(RULES) if mask >> bit & 1]
    counts = rows.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    return counts.select(
        "n",
        "failed",
        F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, name in rules))).alias("r"),
    ).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"),
    )
