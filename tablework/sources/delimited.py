"""Read and write delimited text files, preserving quotes, delimiters, newlines and surrounding whitespace."""

import csv
import io
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.functions.names import as_schema
from tablework.operators.checks import SchemaMismatch
from tablework.plans.sizing import estimate_size_bytes

_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. Quotes inside a quoted field are always escaped by doubling.

    Empty strings and `null_marker` are both read as null. If `multiline` is True, fields may contain newlines and
    each file is read by one task; if False, Spark can split a large file across tasks. If None, large files are
    split unless a quick parallel scan finds a line with unbalanced quotes.
    Line endings are auto-detected in files with a header; files without one must use `line_end`.
    """

    separator: str = ","
    header: bool = True
    null_marker: str = ""
    multiline: bool | None = None
    line_end: str = "\n"

    def options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "quote": '"',
            "escape": '"',
            "nullValue": self.null_marker,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            **({} if self.header else {"lineSep": self.line_end}),
        }


CSV_DIALECT = Dialect()
CSV_NA_DIALECT = Dialect(null_marker="NA")
TSV_DIALECT = Dialect(separator="\t")
COLON_DIALECT = Dialect(separator=":")


def read_delimited(
    spark: SparkSession,
    path: str,
    dialect: Dialect = CSV_DIALECT,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
) -> DataFrame:
    """Read a file, a directory or all files matching a glob pattern.

    With a schema, type inference is skipped, any header must list the schema's columns in order, and a value
    that cannot be parsed as its type fails the job. Without one, column names come from the header (or default to
    `_c0`, `_c1`, ...) and types are inferred in an extra pass, or are all strings if `infer_types` is False.
    """
    reader = _build_reader(spark, _resolve_multiline(spark, path, dialect), "FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=infer_types)
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_validated(
    spark: SparkSession, path: str, dialect: Dialect, schema: StructType | str
) -> DataFrame:
    """Validate every header and record against the schema, then read the files with `read_delimited`.

    Raises `SchemaMismatch` for a wrong column count, or with the position, name and type of a mismatched column.
    Without this validation pass, an invalid value goes undetected until a query reads its column.
    """
    expected_schema, dialect = as_schema(schema), _resolve_multiline(
        spark, path, dialect
    )
    permissive_reader = _build_reader(spark, dialect, "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_record"
    )
    records_df = permissive_reader.csv(
        path,
        StructType([*expected_schema]).add("_record", "string"),
        enforceSchema=False,
    )
    try:
        corrupt_row = (
            records_df.select("*", "_metadata.file_path")
            .filter(F.col("_record").isNotNull())
            .first()
        )
    except Py4JJavaError as error:
        if path_match := re.search(r"CSV file: (\S+)", str(error)):
            header_names = (
                _build_reader(spark, dialect, "PERMISSIVE")
                .csv(unquote(path_match[1]))
                .columns
            )
            mismatches = (
                repr(name) if name != field.name else None
                for name, field in zip(header_names, expected_schema)
            )
            raise _build_mismatch_error(
                f"the header of {path_match[1]}",
                expected_schema,
                len(header_names),
                mismatches,
            ) from None
        raise
    if corrupt_row is None:
        return read_delimited(spark, path, dialect, expected_schema)

    raw_values = next(
        csv.reader(
            io.StringIO(corrupt_row["_record"].lstrip("\r\n")),
            delimiter=dialect.separator,
        )
    )
    raw_values = [
        None if raw in ("", dialect.null_marker) else raw for raw in raw_values
    ]
    casts = [
        F.lit(raw).try_cast(field.dataType)
        for raw, field in zip(raw_values, expected_schema)
    ]
    parsed_values = spark.range(1).select(casts).first()
    mismatches = (
        repr(raw) if raw and parsed is None else None
        for raw, parsed in zip(raw_values, parsed_values)
    )
    raise _build_mismatch_error(
        f"the record {corrupt_row['_record'][:200]!r} of {corrupt_row[-1]}",
        expected_schema,
        len(raw_values),
        mismatches,
    )


def _build_mismatch_error(
    location: str, schema: StructType, n_found: int, mismatches: Iterable[str | None]
) -> SchemaMismatch:
    errors = [f"expected {len(schema)} columns, found {n_found}"] * (
        n_found != len(schema)
    ) + [
        f"column {position}: expected {field.name} {field.dataType.simpleString()}, found {actual}"
        for position, (field, actual) in enumerate(zip(schema, mismatches), start=1)
        if actual
    ]
    return SchemaMismatch("; ".join([f"{location} does not fit", *errors]))


def _build_reader(spark: SparkSession, dialect: Dialect, mode: str) -> DataFrameReader:
    options = {
        "emptyValue": dialect.null_marker,
        "multiLine": dialect.multiline,
        "mode": mode,
    }
    return spark.read.options(**dialect.options(), **options)


def _resolve_multiline(spark: SparkSession, path: str, dialect: Dialect) -> Dialect:
    """Return the dialect with `multiline` resolved. The scan is skipped if every file fits in one input partition."""
    if dialect.multiline is not None:
        return dialect
    lines_df = spark.read.text(path, lineSep=dialect.options().get("lineSep"))
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    if (
        estimate_size_bytes(lines_df) <= max_partition_bytes
        or lines_df.filter(F.col("_metadata.file_size") > max_partition_bytes).isEmpty()
    ):
        return replace(dialect, multiline=True)
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return replace(dialect, multiline=not lines_df.filter(n_quotes % 2 == 1).isEmpty())


def write_delimited(
    df: DataFrame, path: str, dialect: Dialect = CSV_DIALECT, min_files: int = 1
) -> None:
    """Write `*.csv` files to a new directory without a shuffle, keeping each small enough for one read task."""
    rows_per_file = (
        _ROWS_PER_FILE
        if min_files == 1
        else min(_ROWS_PER_FILE, max(1, df.count() // min_files))
    )
    df.write.options(
        **dialect.options(),
        maxRecordsPerFile=rows_per_file,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)
