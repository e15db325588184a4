"""Helpers over VARIANT values parsed from JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(text: Column) -> Column:
    """Parse JSON text that must be one object; null for anything else."""
    return F.when(text.rlike(r"\A\s*\{"), _only_value(text))


def array_elements(text: Column) -> Column:
    """Elements of JSON text that must be one array; null for anything else."""
    return F.when(text.rlike(r"\A\s*\["), F.try_variant_get(_only_value(text), "$", "array<variant>"))


def array_length(text: Column) -> Column:
    """Number of elements of JSON text that must be one array; null for anything else."""
    return F.array_size(array_elements(text))


def _only_value(text: Column) -> Column:
    """The value that makes up the whole text.

    The parser stops after the first value.  Inside brackets, text that goes on
    after it is a syntax error or a second element.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(parsed, "$[1]", "variant")
    return F.when(second.isNull(), F.try_variant_get(parsed, "$[0]", "variant"))


def allow_repeated_keys(spark) -> None:
    """Read objects that repeat a key, as JSON readers commonly do: the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def present(value: Column) -> Column:
    """True when a looked-up VARIANT exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def as_text(value: Column) -> Column:
    """A VARIANT as text: strings unquoted, other values as JSON."""
    return F.try_variant_get(value, "$", "string")


def field(doc: Column, name: str) -> Column:
    """Top-level field of a JSON object by exact name, as VARIANT."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(doc, f"$['{escaped}']", "variant")


def evaluate_once(df, keep: list, **exprs: Column):
    """Select ``keep`` plus ``exprs``, evaluating each expression once per row.

    Filters on derived columns are otherwise copied below the projection with
    every alias inlined, so a JSON parse referenced by several conditions
    would run once per reference.  A one-element generator is a boundary the
    optimizer does not push filters through.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline_outer(packed))
