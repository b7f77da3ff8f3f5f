"""Typed reads of JSON text, on Spark's variant type.

``try_parse_json`` gives null for text that is not JSON, and
``schema_of_variant`` tells a JSON integer (``BIGINT``) from a string, a
fraction or a list, so a field is only taken when it has the required type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant; null when the text is not one JSON value.

    The parser stops after the first value and ignores what follows.  Text
    after it shows up inside brackets or inside braces, at least in one of them.
    """
    col = F.col(text) if isinstance(text, str) else text
    in_list = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_list, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"


def field_type(v: Column, key: str) -> Column:
    """Spark type name of field ``key`` (``BIGINT``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(F.variant_get(v, _path(key), "variant"))


def has_field(v: Column, key: str) -> Column:
    return F.variant_get(v, _path(key), "variant").isNotNull()


def integer(v: Column, key: str) -> Column:
    """Field ``key`` when it is a JSON integer, else null."""
    return F.when(field_type(v, key) == "BIGINT", F.try_variant_get(v, _path(key), "bigint"))


def string(v: Column, key: str) -> Column:
    """Field ``key`` when it is a JSON string, else null."""
    return F.when(field_type(v, key) == "STRING", F.try_variant_get(v, _path(key), "string"))


def boolean(v: Column, key: str) -> Column:
    return F.when(field_type(v, key) == "BOOLEAN", F.try_variant_get(v, _path(key), "boolean"))


def number(v: Column, key: str, to: str = "double") -> Column:
    """Field ``key`` when it is a JSON number (integer or fraction)."""
    t = field_type(v, key)
    numeric = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return F.when(numeric, F.try_variant_get(v, _path(key), to))


def integer_or_text(v: Column, key: str) -> Column:
    """A JSON integer, or a string that holds one (``"7"``), as bigint."""
    t = field_type(v, key)
    text = F.try_variant_get(v, _path(key), "string")
    return F.when(t == "BIGINT", F.try_variant_get(v, _path(key), "bigint")).when(
        (t == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")
    )


def value(v: Column, key: str) -> Column:
    """Field ``key`` as a variant (null when absent)."""
    return F.variant_get(v, _path(key), "variant")


def long_list(v: Column, key: str) -> Column:
    """Field ``key`` when it is a list; elements that are not integers become null."""
    t = field_type(v, key)
    items = F.when(t.startswith("ARRAY<"), F.try_variant_get(v, _path(key), "array<variant>"))
    return F.transform(items, lambda item: F.when(F.schema_of_variant(item) == "BIGINT", F.try_variant_get(item, "$", "bigint")))


def string_list(v: Column, key: str) -> Column:
    """Field ``key`` when it is a list, as strings."""
    t = field_type(v, key)
    return F.when(t.startswith("ARRAY<"), F.try_variant_get(v, _path(key), "array<string>"))
