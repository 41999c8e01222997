"""Deduplicate personnel records and normalize Social Security numbers (SSNs)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import dashed_ssn, remove_dashes
from tablework.jobs.tables import SCHEMAS, read_table
from tablework.operators.dedup import deduplicate_normalized
from tablework.sources.delimited import (
    COLON_DIALECT,
    Dialect,
    read_delimited,
    write_delimited,
)
from tablework.sources.parquet import export_round_robin
from tablework.workspace import make_unique_path

logger = logging.getLogger(__name__)


def deduplicate_people(people_df: DataFrame) -> DataFrame:
    """Deduplicate records, ignoring name case and SSN dashes. Retained records keep their original values."""
    normalized_names = {
        col_name: F.lower(col_name)
        for col_name in ("first_name", "middle_name", "last_name")
    }
    return deduplicate_normalized(
        people_df, {**normalized_names, "ssn": remove_dashes(F.col("ssn"))}
    )


def dedup_people_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n_files: int = 8,
    dialect: Dialect = COLON_DIALECT,
) -> DataFrame:
    """Deduplicate the colon-delimited personnel records at `input_path` and overwrite `output_path` as Parquet."""
    people_df = read_delimited(spark, input_path, dialect, SCHEMAS["people"])
    exported_df = export_round_robin(
        deduplicate_people(people_df), output_path, n_files
    )
    logger.info("%s holds %d persons", output_path, exported_df.count())
    return exported_df


def people_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage personnel records as colon-delimited text, deduplicate them and write eight Parquet files."""
    base_dir = make_unique_path(spark, "people")
    write_delimited(
        read_table(spark, data_dir, "people"), f"{base_dir}/text", COLON_DIALECT
    )
    return dedup_people_files(spark, f"{base_dir}/text", f"{base_dir}/distinct")


def people_headerless_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read personnel records from headerless CSV files without a schema, as string columns named by position."""
    csv_path = make_unique_path(spark, "people")
    headerless_dialect = Dialect(header=False)
    write_delimited(
        read_table(spark, data_dir, "people"), csv_path, headerless_dialect, min_files=4
    )
    raw_df = read_delimited(spark, csv_path, headerless_dialect, infer_types=False)
    return raw_df.toDF(*(f"col_{position}" for position in range(len(raw_df.columns))))


def people_ssn_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each SSN with dashes and extract its last four digits. Both values are null if the SSN is malformed."""
    people_df = read_table(spark, data_dir, "people").select(
        "first_name", "last_name", "ssn"
    )
    formatted_df = people_df.withColumn("ssn_formatted", dashed_ssn(F.col("ssn")))
    return formatted_df.withColumn("ssn_last4", F.substring("ssn_formatted", -4, 4))
