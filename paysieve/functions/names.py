"""Helpers for quoting and aliasing columns in SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Escape and backtick-quote source column names so that they are safe to use in SQL."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return one column per SQL expression, aliased to its key in the mapping."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]
