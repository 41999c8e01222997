"""Validate, decode and encode message bodies, each expected to hold a single UTF-8 JSON object."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablework.functions.names import as_schema

READABLE = "readable"
EMPTY = "empty"
CORRUPT = "corrupt"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """Check whether the body is valid UTF-8 containing exactly one complete JSON object. Never returns null."""
    return _parse_single_object(body, StructType()).isNotNull()


def _parse_single_object(body: Column, schema: StructType) -> Column:
    """Parse the body in one pass into `schema` plus a `_seal` field; return null unless it is a single JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the body is wrapped
    in an array and followed by a sentinel object containing the body's hash. The sentinel is parsed as the
    second element only if the body is exactly one well-formed value.
    """
    text = body.cast("string")
    sentinel = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json,
        ArrayType(StructType([*schema]).add("_seal", "string")),
        _STRICT_JSON_OPTIONS,
    )
    payload = F.transform(
        F.array(parsed),
        lambda arr: F.when(F.get(arr, 1)["_seal"] == sentinel, F.get(arr, 0)),
    )[0]
    return F.when(
        F.is_valid_utf8(text) & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), payload
    )


def body_status(body: Column) -> Column:
    """Classify the body as 'empty' (null or zero bytes), 'readable' (a single JSON object) or 'corrupt'."""
    is_empty = body.isNull() | (F.length(body) == 0)
    return (
        F.when(is_empty, EMPTY).when(is_json_object(body), READABLE).otherwise(CORRUPT)
    )


def decode_body(body: Column, schema: str) -> Column:
    """Parse the body into a struct, or return null if it is empty or corrupt.

    Missing fields and fields of the wrong type become null without affecting the other fields.
    """
    return F.transform(
        F.array(_parse_single_object(body, as_schema(schema))),
        lambda obj: obj.dropFields("_seal"),
    )[0]


def encode_body(fields: Mapping[str, Column]) -> Column:
    """Serialize the given fields as single-line JSON, omitting null fields."""
    aliased_cols = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*aliased_cols), {"ignoreNullFields": "true"})
