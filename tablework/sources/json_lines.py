"""Read and write JSON Lines files (one JSON object per line)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_corrupt_record"


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read trusted files with an explicit schema, matching fields by name. A corrupt record fails the job."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_json_recursive(
    spark: SparkSession, pattern: str, required: str | None = None
) -> DataFrame:
    """Recursively read all files in the directories matching `pattern`, tolerating corrupt records.

    The nested schema is inferred in an extra pass; the `required` columns are included with their declared
    types even if no record contains them. `CORRUPT_RECORD_COLUMN` holds the raw text of each line that could
    not be parsed, and is null for valid records.
    """
    reader = spark.read.options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        recursiveFileLookup=True,
    )
    required_fields = [
        *(StructType.fromDDL(required) if required else []),
        StructField(CORRUPT_RECORD_COLUMN, StringType()),
    ]
    fields_by_name = {
        field.name: field for field in [*reader.json(pattern).schema, *required_fields]
    }
    return reader.json(pattern, StructType(list(fields_by_name.values())))


def write_json_lines(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write one JSON object per row. Timestamps keep microsecond precision, which Spark's default format drops."""
    df.write.partitionBy(*partition_by).options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).json(path, mode=mode)
