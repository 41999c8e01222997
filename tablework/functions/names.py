"""Helpers for parsing schemas and quoting column names that may contain spaces, dots or brackets."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a top-level column, treating `name` literally."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[str]:
    """Quote top-level column names for methods like `select` that accept strings."""
    return [quote_identifier(name) for name in names]


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string like 'id bigint, name string', or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
