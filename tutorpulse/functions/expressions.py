"""Column-level building blocks. All are native Spark expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` for a decimal amount over an integer count.

    Decimal division keeps at least 13 places for a ``decimal(18,2)`` over an ``int``, so a
    later rounding to 1 or 2 places is exact. NULL for a zero or NULL divisor: Spark's ANSI
    mode raises on division by zero, so the divisor goes through ``nullif``.
    """
    return numerator / F.nullif(denominator, F.lit(0))


def round_money(value: Column, places: int, precision: int = 18) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals) to a fixed decimal type."""
    return F.round(value, places).cast(f"decimal({precision},{places})")


# Follows the text inside an array, so that a parse which stops early can be told.
_END_OF_TEXT = "end of text"


def parse_json(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL or invalid text.

    Spark's parser stops after the first value and ignores what follows. The text is therefore
    parsed as the first element of an array that must end with a mark, which makes
    ``{"a": 1} junk`` invalid. Objects that repeat a key are valid, and the last value counts,
    with the session setting ``spark.sql.variant.allowDuplicateKeys`` of the jobs.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_OF_TEXT}"]')))
    whole = ((F.try_variant_get(parsed, "$[1]", "string") == _END_OF_TEXT)
             & F.variant_get(parsed, "$[2]", "variant").isNull())
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


def computed_once(**columns: Column) -> Column:
    """``columns`` by their names, from a generator that makes one row of each row.

    Spark copies an expression into every filter and projection above that uses it, so parsed text
    would be parsed several times. What a generator makes is not copied, while filters on other
    columns still reach the scan.
    """
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))


def json_raw(variant: Column, key: str) -> Column:
    """The JSON text of a top-level field: ``true``, ``"true"``, ``null``; NULL when absent.

    Keeping the raw text lets callers tell a JSON boolean from a quoted string and a JSON null
    from an absent key, which typed extraction would blur.
    """
    return F.to_json(F.variant_get(variant, f"$.{key}", "variant"))


def json_bool(variant: Column, key: str) -> Column:
    """A JSON boolean field; NULL when absent, JSON null, or any non-boolean value."""
    raw = json_raw(variant, key)
    return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))


def json_present(variant: Column, key: str) -> Column:
    """True when the key exists with a non-null value of any type."""
    raw = json_raw(variant, key)
    return F.coalesce(raw != "null", F.lit(False))


def json_string(variant: Column, key: str) -> Column:
    """A field as text (numbers rendered as text); NULL when absent or JSON null."""
    return F.try_variant_get(variant, f"$.{key}", "string")


def like_any(text: Column, patterns: Iterable[str]) -> Column:
    """True when ``text`` matches any SQL LIKE pattern ('%' any run, '_' any one character)."""
    result = None
    for pattern in patterns:
        term = text.like(pattern)
        result = term if result is None else (result | term)
    return result if result is not None else F.lit(False)


def map_exact(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches from ``mapping``; other values, NULL included, pass through."""
    groups: dict[str, list[str]] = {}
    for source, target in mapping.items():
        groups.setdefault(target, []).append(source)
    expr = None
    for target, sources in groups.items():
        cond = value.isin(sources)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return value if expr is None else expr.otherwise(value)


def spread_nulls(key: Column, unique: Column) -> Column:
    """A join key whose NULLs become distinct values that match nothing.

    NULL keys never match in an equi-join, yet they all hash to the same shuffle partition,
    so a table where a third of the keys are missing would send that third to one task.
    Each NULL is replaced by a per-row value that starts with a NUL character, which no real
    id carries, so rows spread evenly and still match nothing.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), unique.cast("string")))
