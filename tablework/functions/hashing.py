"""Row hashes used in place of random numbers so that results are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(cols: Sequence[Column | str], seed: int) -> Column:
    """Return a 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so (null, 1) and (1, null) would collide. A null flag per column prevents this.
    """
    hash_inputs = [expr for col in cols for expr in (F.isnull(col), col)]
    return F.xxhash64(F.lit(seed).cast("long"), *hash_inputs)


def deterministic_uniform(cols: Sequence[Column | str], seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the column values and the seed."""
    return F.shiftrightunsigned(row_hash(cols, seed), 11) / float(1 << 53)


def file_position() -> Column:
    """Return the Parquet file path hash and row index as a compact sort key that distinguishes exact duplicates."""
    return F.struct(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
