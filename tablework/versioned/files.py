"""Read and write the Parquet data files of a versioned table. Partitioned tables use one directory per partition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tablework.functions.names import column, columns, quote_identifier
from tablework.operators.checks import SchemaMismatch
from tablework.versioned.history import Version
from tablework.versioned.manifest import NO_SUCCESS_MARKER_OPTIONS

PARTITION_COLUMN = "_partition"

# Path-safe strings are used as directory names unchanged. Others, such as the empty string, would not round-trip and
# are hex-encoded. Strings too long for a directory name are hashed, so their partitions cannot be pruned.
_PLAIN_VALUE_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 .,'&()_-]{0,63}\z"
_SPELT, _HASHED = "~x", "~h"
_MAX_HEX_ENCODED_BYTES = 100


def labelled(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Add `PARTITION_COLUMN`, the value that names each row's partition directory, if the table is partitioned."""
    if partition_by is None or PARTITION_COLUMN in df.columns:
        return df
    value = column(partition_by)
    data_type = df.schema[partition_by].dataType
    if isinstance(data_type, StringType):
        value = _encode_partition_value(value)
    elif not isinstance(data_type, (IntegralType, BooleanType, DateType)):
        raise SchemaMismatch(
            f"cannot divide a table by {partition_by}, a column of type {data_type.simpleString()}"
        )
    return df.withColumn(PARTITION_COLUMN, value)


def write_files(df: DataFrame, partition_by: str | None, output_dir: str) -> None:
    """Write the DataFrame to a new directory without repartitioning it."""
    writer = labelled(df, partition_by).write.options(**NO_SUCCESS_MARKER_OPTIONS)
    writer.parquet(output_dir, partitionBy=PARTITION_COLUMN if partition_by else None)


def read_files(
    table_path: str, version: Version, manifest_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Read the data files listed in `manifest_df` for a table version, appending any `extra_columns`."""
    spark = manifest_df.sparkSession
    paths = _resolve_read_paths(manifest_df) if version.n_files else []
    unhashed_paths, hashed_paths = (
        [
            f"{table_path}/{path}"
            for path, is_hashed in paths
            if is_hashed == select_hashed
        ]
        for select_hashed in (False, True)
    )
    # Derive the partition column from the directory name to enable partition pruning.
    projection = [
        (
            _decode_partition_value(f)
            if f.name == version.partition_by
            else quote_identifier(f.name)
        )
        for f in version.schema
    ]
    df = _read_parquet(spark, table_path, version, unhashed_paths).select(
        *projection, *extra_columns
    )
    if hashed_paths:
        return df.union(
            _read_parquet(spark, table_path, version, hashed_paths).select(
                *columns(version.schema.names), *extra_columns
            )
        )
    return df


def _resolve_read_paths(manifest_df: DataFrame) -> list[tuple[str, bool]]:
    """Return the paths to read, each flagged if it is in a hashed partition. Use a commit's directory when all
    of its files are selected, which is also faster to list, and individual file paths otherwise.
    """
    is_hashed = f"startswith(partition, '{PARTITION_COLUMN}={_HASHED}')"
    is_full_commit = (
        f"count(*) OVER (PARTITION BY added_by, {is_hashed}) = written_with"
    )
    paths_df = manifest_df.coalesce(1).selectExpr(
        f"if({is_full_commit}, substring_index(path, '/', 2), path)", is_hashed
    )
    return sorted(paths_df.distinct().collect())


def _encode_partition_value(value: Column) -> Column:
    return (
        F.when(value.rlike(_PLAIN_VALUE_PATTERN), value)
        .when(
            F.octet_length(value) <= _MAX_HEX_ENCODED_BYTES,
            F.concat(F.lit(_SPELT), F.hex(value)),
        )
        .otherwise(F.concat(F.lit(_HASHED), F.md5(value)))
    )


def _decode_partition_value(field: StructField) -> Column:
    value = F.col(PARTITION_COLUMN)
    if isinstance(field.dataType, StringType):
        decoded_value = F.unhex(F.substr(value, F.lit(len(_SPELT) + 1))).cast("string")
        value = F.when(value.startswith(_SPELT), decoded_value).otherwise(value)
    return value.alias(field.name)


def _read_parquet(
    spark: SparkSession, table_path: str, version: Version, paths: list[str]
) -> DataFrame:
    schema = version.schema
    if version.partition_by:
        schema = StructType(
            [
                *schema,
                StructField(PARTITION_COLUMN, schema[version.partition_by].dataType),
            ]
        )
    return spark.read.schema(schema).option("basePath", table_path).parquet(*paths)
