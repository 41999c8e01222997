"""Manifests list a version's data files as a regular Parquet table that Spark can build, join and aggregate.

Each entry holds a file's table-relative `path`, the version that added it (`added_by`), its `partition` directory,
`n_rows`, `size_bytes`, and the number of files in the same write (`written_with`). Files removed by a version
appear in its manifest as tombstones, flagged `retired`.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablework.versioned.history import version_folder

MANIFEST_NAME = "manifest"
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_SCHEMA = (
    "path string, added_by bigint, partition string, n_rows bigint, size_bytes bigint, written_with bigint, "
    "retired boolean"
)


def read_manifests(
    spark: SparkSession, table_path: str, *version_dirs: str
) -> DataFrame:
    """Read the manifest entries in the given version directories, each tagged with the `_version` that lists it."""
    reader = spark.read.schema(f"{_SCHEMA}, _version bigint").option(
        "basePath", table_path
    )
    return reader.parquet(
        *(f"{table_path}/{version_dir}/{MANIFEST_NAME}" for version_dir in version_dirs)
    )


def file_uri() -> Column:
    """Return the URI of each row's source file as a `_file` column to add to a scan."""
    return F.col("_metadata.file_path").alias("_file")


def filter_entries_by_uri(entries: DataFrame, uris_df: DataFrame) -> DataFrame:
    """Return the manifest entries whose file URI appears in the `_file` column of `uris_df`."""
    path = F.regexp_extract(_decode_uri("_file"), r".*/(_version=\d+/.*)", 1)
    return entries.join(uris_df.select(path.alias("path")), "path", "left_semi")


def build_manifest_entries(
    spark: SparkSession, staging_path: str, version_number: int
) -> DataFrame:
    """Build manifest entries for the data files staged for a new version. Only Parquet footers are read."""
    staged_df = (
        spark.read.schema("_none int")
        .option("recursiveFileLookup", True)
        .parquet(f"{staging_path}/_kind=*")
    )
    relative_path = F.substring_index(
        _decode_uri("_file"), f"/{staging_path.rpartition('/')[2]}/", -1
    )
    files = (
        staged_df.groupBy(file_uri(), "_metadata.file_size")
        .count()
        .coalesce(1)
        .withColumn("inside", relative_path)
    )
    return files.selectExpr(
        f"'{version_folder(version_number)}/' || inside AS path",
        f"{version_number}L AS added_by",
        "regexp_extract(inside, '/(.*)/') AS partition",
        "count AS n_rows",
        "file_size AS size_bytes",
        "count(*) OVER (PARTITION BY substring_index(inside, '/', 1)) AS written_with",
        "false AS retired",
    )


def _decode_uri(uri_column: str) -> Column:
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def write_manifest(
    entries: DataFrame, output_dir: str, version_number: int
) -> dict[str, int]:
    """Write a version's manifest. Returns the version's `n_rows`, `n_files` and `size_bytes`, along with its
    `written` and `dropped` row counts."""
    metrics = {
        "n_rows": "if(retired, 0, n_rows)",
        "n_files": "if(retired, 0, 1)",
        "size_bytes": "if(retired, 0, size_bytes)",
        "written": f"if(added_by = {version_number}, n_rows, 0)",
        "dropped": "if(retired, n_rows, 0)",
    }
    observation = Observation()
    sums = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in metrics.items()
    ]
    writer = (
        entries.coalesce(1)
        .observe(observation, *sums)
        .write.options(**NO_SUCCESS_MARKER_OPTIONS)
    )
    writer.parquet(f"{output_dir}/{MANIFEST_NAME}", "overwrite")
    return observation.get
