"""Compare DataFrames as multisets of rows, independent of row order and file layout."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.hashing import row_hash
from tablework.functions.names import columns


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and a 64-character `fingerprint`. Each task emits only three numbers.

    Two independent row hashes are summed exactly. Unlike XOR, a sum also changes when two duplicates of
    a row are added.
    """
    cols = columns(df.columns)
    hash_sums = [F.sum(row_hash(cols, seed).cast("decimal(28,0)")) for seed in (1, 2)]
    digest = F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
    return df.agg(F.count("*").alias("n_rows"), digest.alias("fingerprint"))


def compare_fingerprints(variants: Mapping[str, DataFrame]) -> DataFrame:
    """Return a fingerprint per `variant_name`, with `same_as_original` true if it matches the first variant."""
    original_name, original_df = next(iter(variants.items()))
    fingerprint_dfs = [
        fingerprint(df.select(columns(original_df.columns))).select(
            F.lit(name).alias("variant_name"), "*"
        )
        for name, df in variants.items()
    ]
    combined_df = reduce(DataFrame.union, fingerprint_dfs).agg(
        F.collect_list(F.struct("*")).alias("prints"),
        F.max(
            F.when(F.col("variant_name") == original_name, F.col("fingerprint"))
        ).alias("original"),
    )
    comparison_df = combined_df.select(F.inline("prints"), "original")
    return comparison_df.withColumn(
        "same_as_original", F.col("fingerprint") == F.col("original")
    ).drop("original")


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check that two DataFrames are equal as multisets, barring a hash collision. Input rows are not shuffled."""
    if sorted(left_df.dtypes) != sorted(right_df.dtypes):
        return False
    return all(
        row["same_as_original"]
        for row in compare_fingerprints({"left": left_df, "right": right_df}).collect()
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row whose `copies_before` and `copies_after` differ, using null-safe equality.

    A column missing from one side is treated as null on that side.
    """
    combined_df = before_df.withColumn("_after", F.lit(False)).unionByName(
        after_df.withColumn("_after", F.lit(True)), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(
            columns(name for name in combined_df.columns if name != "_after")
        )
        .agg(
            F.count_if(~F.col("_after")).alias("copies_before"),
            F.count_if("_after").alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )
