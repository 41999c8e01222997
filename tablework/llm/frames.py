"""Spark helpers shared by the operators: Arrow UDFs over text, row keys and broadcast size checks."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablework.functions.names import as_schema
from tablework.llm.arrays import slice_by_size, release_memory
from tablework.operators.joins import lookup_join
from tablework.plans.sizing import get_broadcast_threshold, estimate_size_bytes
from tablework.session import session_settings

ROW_KEY = ["id_key", "text_key"]

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BROADCAST_ROWS = 500_000
# Fixed overhead added to each row's size, which bounds the row count of a slice of very short texts.
_BYTES_PER_ROW = 512


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns. They are never null, and are equal for rows with the same id and text."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    return [
        id_key.alias("id_key"),
        F.xxhash64(utf8(), F.isnull("doc_id")).alias("text_key"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    return (
        unique_column_name(df, f"_{name}")
        if name.lower() in map(str.lower, df.columns)
        else name
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small input, whose few row groups would leave cores idle. Large inputs are returned unchanged."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(docs)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else docs
    )


def _can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled in the session and the row count is within the broadcast limit."""
    return (
        get_broadcast_threshold(df.sparkSession) >= 0
        and df.count() <= _MAX_BROADCAST_ROWS
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a materialized DataFrame of a few numeric columns."""
    return F.broadcast(df) if _can_broadcast(df) else df


def broadcast_or_salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a narrow, materialized lookup table: broadcast it if small, otherwise use a salted join."""
    if _can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)
    return lookup_join(facts, lookup, join_keys, how)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = 3 << 20
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about `max_bytes` (but at least one row) for jobs run inside the `with` block.

    Each batch is copied several times off-heap. Partition sizes do not bound the batch size because they are
    measured after compression, which greatly shrinks near-duplicate data.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": max_bytes}
    )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping],
    schema: str,
    *input_cols: Column,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `compute` takes one Arrow array per input column and returns the output values by column name. It receives about
    `slice_bytes` of the first input per call, which bounds its memory use. Other columns stay in the JVM.
    """
    output_schema = as_schema(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(arrays[0].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(arrays[0]).fill_null(0).to_numpy() + _BYTES_PER_ROW,
                slice_bytes,
            ):
                outputs = compute(*(array[row_slice] for array in arrays))
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )
        release_memory()

    struct_col = unique_column_name(df, "_results")
    result_df = df.withColumn(
        struct_col, F.arrow_udf(process_batches, output_schema)(*input_cols)
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)
