"""Format conversations as training text with a loss mask.

A template names each role's label and whether its text is learned.  A small
state machine over the roles checks the order of turns.  Every turn becomes
three segments, opening, text and closing, each with its own loss flag; only
texts of learned roles carry the loss.  Characters that could form a control
string are escaped inside texts, so the turns can be read back exactly.

Turns are ordered by number, then role, then text; repeated rows stay as turns
of their own.  A null text or role is empty.  Roles that the template lacks
are formatted under their own name, without loss, and make the order invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

OPEN, AFTER_LABEL, CLOSE = "### ", ": ", " </turn>\n"

# Each character that control strings are built from, and what stands for it.
# The backslash comes first when escaping and last when reading back.
ESCAPES = (("\\", "\\s"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


@dataclass(frozen=True)
class Template:
    """``labels``: role to label.  ``learned``: roles whose text has the loss.
    ``order``: for each state, the roles that may follow it; a role is also
    the state after it.  ``ends``: states in which a conversation may end."""

    labels: tuple[tuple[str, str], ...] = (("system", "System"), ("user", "User"), ("assistant", "Assistant"))
    learned: tuple[str, ...] = ("assistant",)
    order: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("start", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    ends: tuple[str, ...] = ("assistant",)


DEFAULT = Template()


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _label(role: Column, template: Template) -> Column:
    """The role's label; a role without one is marked by an equals sign."""
    label = F.concat(F.lit("="), escaped(role))
    for name, known in template.labels:
        label = F.when(role == name, F.lit(known)).otherwise(label)
    return label


def _role(label: Column, template: Template) -> Column:
    role = unescaped(F.substring(label, 2, 2**31 - 1))
    for name, known in template.labels:
        role = F.when(label == known, F.lit(name)).otherwise(role)
    return role


def valid_order(roles: Column, template: Template = DEFAULT) -> Column:
    """Run the template's state machine over an array of roles."""

    def step(state: Column, role: Column) -> Column:
        after = F.lit("stopped")
        for before, allowed in template.order:
            after = F.when((state == before) & role.isin(*allowed), role).otherwise(after)
        return after

    return F.aggregate(roles, F.lit("start"), step).isin(*template.ends)


def format_conversations(turns: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """One row per ``conv_id`` of a table with ``conv_id``, ``turn``, ``role``
    and ``text``: ``valid`` turn order, ``segments`` (text and loss flag) and
    the ``formatted`` text they form."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(said: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(OPEN), _label(said.role, template), F.lit(AFTER_LABEL)), F.lit(False)),
            segment(escaped(said.text), said.role.isin(*template.learned)),
            segment(F.lit(CLOSE), F.lit(False)),
        )

    made = grouped.select(
        "conv_id",
        valid_order(F.transform("turns", lambda said: said.role), template).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda part: part.text), ""))


def read_turns(formatted: str = "formatted", template: Template = DEFAULT) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation."""
    pieces = F.split(formatted, CLOSE)
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def read(piece: Column) -> Column:
        body = F.substring(piece, len(OPEN) + 1, 2**31 - 1)
        label = F.substring_index(body, AFTER_LABEL, 1)
        text = F.substr(body, F.length(label) + F.lit(len(AFTER_LABEL) + 1))
        return F.struct(_role(label, template).alias("role"), unescaped(text).alias("text"))

    return F.transform(whole, read)


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda part: part.loss), lambda part: unescaped(part.text)), "")


def digests(formatted: DataFrame, template: Template = DEFAULT) -> DataFrame:
    """Counts and SHA-256 digests per conversation, read back from the
    formatted text and its loss mask, to compare with the source."""
    read = formatted.withColumn("_turns", read_turns("formatted", template)).withColumn("_learned", learned_text())
    lines = F.transform("_turns", lambda said: F.concat(said.role, F.lit("\n"), said.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
