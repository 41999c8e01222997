"""SQL MERGE implemented with joins.

Source columns are resolved by name. Duplicate target rows are all updated. If multiple source rows match
the same target row, the match is ambiguous and none of them is applied.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tablework.functions.names import column, columns
from tablework.operators.checks import SchemaMismatch
from tablework.operators.dedup import get_latest_per_key
from tablework.operators.joins import lookup_join
from tablework.plans.sizing import fits_broadcast

N_UPDATED = "_n_updated"
N_AMBIGUOUS = "_n_ambiguous"

_RANGE_FILTER_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


@dataclass(frozen=True)
class Merge:
    """A merge specification. The default is an upsert: update matched rows and insert unmatched source rows.

    `assign` and `only_if` receive the matched target row and the source row as struct columns. `assign` returns
    the new values by column name; `only_if` restricts which matches are updated. As with SQL's `=`, a key
    containing a null never matches unless `nulls_match` is set.
    """

    keys: Sequence[str]
    assign: Callable[[Column, Column], Mapping[str, Column]] | None = None
    only_if: Callable[[Column, Column], Column] | None = None
    insert: bool = True
    nulls_match: bool = False

    @classmethod
    def adding(cls, keys: Sequence[str], *sum_cols: str) -> "Merge":
        """Create a merge that increments `sum_cols` in matched target rows by the source values."""
        return cls(
            keys,
            assign=lambda old, new: {name: old[name] + new[name] for name in sum_cols},
        )

    @classmethod
    def newer_wins(cls, keys: Sequence[str], sequence_col: str) -> "Merge":
        """Create a merge that only updates rows with a lower or null `sequence_col`, tolerating out-of-order data."""
        return cls(
            keys,
            only_if=lambda old, new: old[sequence_col].isNull()
            | (new[sequence_col] > old[sequence_col]),
        )

    def within_reach(self, source_df: DataFrame) -> Column:
        """Build a range predicate from the source's min and max keys that all matching target rows satisfy.

        The predicate is pushed down to the scan, which prunes partitions and row groups outside these ranges.
        """
        range_fields = [
            field
            for field in source_df.schema
            if field.name in self.keys
            and isinstance(field.dataType, _RANGE_FILTER_TYPES)
        ]
        # Collect the bounds as strings so that the Python process's time zone cannot shift them.
        bound_exprs = [
            F.array(F.min(key), F.max(key)).cast("array<string>")
            for key in columns(f.name for f in range_fields)
        ]
        condition = F.lit(True)
        for field, bounds in zip(
            range_fields, source_df.agg(F.array(bound_exprs)).first()[0]
        ):
            in_range = column(field.name).between(
                *[F.lit(bound).cast(field.dataType) for bound in bounds]
            )
            condition &= (
                (in_range | column(field.name).isNull())
                if self.nulls_match
                else in_range
            )
        return condition

    def matches(
        self, target_df: DataFrame, source_df: DataFrame, *group_by: str
    ) -> DataFrame:
        """Return the keys present on both sides, with target row counts in `N_UPDATED` and `N_AMBIGUOUS`.

        `group_by` lists additional target columns to group the counts by.
        """
        groups = self._paired(target_df, source_df, "inner").groupBy(
            columns([*self.keys, *group_by])
        )
        is_ambiguous = F.col("_sources") > 1
        return groups.agg(
            F.count_if("_applies").alias(N_UPDATED),
            F.count_if(is_ambiguous).alias(N_AMBIGUOUS),
        )

    def updated(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return all target rows, with updates applied to the matched ones."""
        old = F.struct(columns(target_df.columns))
        new = F.col("_new")
        assignments = (
            self.assign(old, new)
            if self.assign
            else {name: new[name] for name in source_df.columns}
        )
        return self._paired(target_df, source_df, "left").select(
            build_update_columns(target_df.schema, F.col("_applies"), assignments)
        )

    def unmatched(self, source_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Return the source rows with no matching target row, including duplicates."""
        return self._join(source_df, matches_df.select(columns(self.keys)), "left_anti")

    def ambiguous(self, source_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Return the source rows that match the same target row as another source row."""
        ambiguous_df = matches_df.filter(F.col(N_AMBIGUOUS) > 0)
        return self._join(
            source_df, ambiguous_df.select(columns(self.keys)), "left_semi"
        )

    def apply(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the merged target. Columns missing from the source are null in inserted rows."""
        merged_df = self.updated(target_df, source_df)
        if self.insert:
            merged_df = merged_df.unionByName(
                self.unmatched(source_df, self.matches(target_df, source_df)),
                allowMissingColumns=True,
            )
        return merged_df.select(columns(target_df.columns))

    def _paired(
        self, target_df: DataFrame, source_df: DataFrame, how: str
    ) -> DataFrame:
        """Join target to source, adding a match count `_sources`, one source row `_new` and an update flag `_applies`.

        The source is first aggregated to one row per key, so a key that is frequent on both sides cannot fan out.
        """
        source_by_key_df = source_df.groupBy(columns(self.keys)).agg(
            F.count("*").alias("_sources"),
            F.first(F.struct(columns(source_df.columns))).alias("_new"),
        )
        should_update = F.col("_sources") == 1
        if self.only_if:
            should_update &= self.only_if(
                F.struct(columns(target_df.columns)), F.col("_new")
            )
        return self._join(target_df, source_by_key_df, how).withColumn(
            "_applies", should_update
        )

    def _join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, lookup_df, self.keys, how, nulls_match=self.nulls_match)


def upsert_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Upsert changes as if applied one at a time in `sequence_col` order. Both inputs must have the same columns.

    A change updates all rows with its key and a lower or null sequence, or is inserted if its key is absent. Keys
    containing a null never match. Building the plan triggers no job; adaptive execution splits hot target keys.
    """
    latest_df = get_latest_changes(changes_df, keys, sequence_col)
    source_df = latest_df.select(*columns(keys), F.struct("*").alias("_new"))
    joined_df = target_df.join(
        F.broadcast(source_df) if fits_broadcast(changes_df) else source_df,
        list(keys),
        "left",
    )
    new = F.col("_new")
    should_update = new.isNotNull() & (
        column(sequence_col).isNull() | (new[sequence_col] > column(sequence_col))
    )
    assignments = {name: new[name] for name in target_df.columns if name not in keys}
    updated_df = joined_df.select(
        build_update_columns(target_df.schema, should_update, assignments)
    )
    return updated_df.unionByName(
        latest_df.join(
            target_df.select(columns(keys)).distinct(), list(keys), "left_anti"
        )
    )


def get_latest_changes(
    changes_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the latest change per key. Keys containing a null keep one change per sequence value."""
    has_null_key = F.array_contains(
        F.array([column(key).isNull() for key in keys]), True
    )
    keyed_df = changes_df.withColumn(
        "_apart", F.when(has_null_key, column(sequence_col))
    )
    return get_latest_per_key(keyed_df, [*keys, "_apart"], [sequence_col]).drop(
        "_apart"
    )


def build_update_columns(
    schema: StructType, condition: Column, assignments: Mapping[str, Column]
) -> list[Column]:
    """Build the projection for a conditional UPDATE of `schema`. All assignments are evaluated on the original row."""
    if unknown_cols := sorted(set(assignments) - set(schema.names)):
        raise SchemaMismatch(f"unknown columns: {', '.join(unknown_cols)}")
    return [
        (
            F.when(condition, assignments[field.name].cast(field.dataType))
            .otherwise(column(field.name))
            .alias(field.name)
            if field.name in assignments
            else column(field.name)
        )
        for field in schema
    ]
