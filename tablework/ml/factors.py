"""Matrix factorisation of ratings with alternating least squares (ALS).

Ratings have the columns `user_id`, `item_id` and `rating`; factors have `id` and `features`.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import dot_product
from tablework.ml import matching_kernel, normal_equations
from tablework.ml.normal_equations import FitParams, block_solutions, completed, packed
from tablework.operators.joins import lookup_join
from tablework.plans.parallel import run_concurrently
from tablework.plans.sizing import choose_partition_count
from tablework.sources.storage import Folder
from tablework.workspace import materialize

FACTOR_SCHEMA = "id bigint, features array<float>"

# Iterations in one query plan reuse the ratings shuffles. The factors are then materialized to truncate the lineage.
_ITERATIONS_PER_PLAN = 5

# A task keeps its block's pairs compressed in memory and decompresses one batch at a time.
_PAIRS_PER_BLOCK = 16_000_000

_OPPOSITE_ID_COLUMN = {"user_id": "item_id", "item_id": "user_id"}

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(matching_kernel)
cloudpickle.register_pickle_by_value(normal_equations)


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: the rank, the number of iterations and the L2 regularisation weight per rating.

    An id with up to `pairs_per_task` distinct user-item pairs is never split across tasks, and a task holds at most
    about `factor_bytes_per_task` of the opposite side's factors. Neither setting affects the result.
    """

    rank: int = 10
    iterations: int = 5
    regularisation: float = 0.01
    seed: int = 1
    pairs_per_task: int = 100_000
    factor_bytes_per_task: int = 256 << 20

    def __post_init__(self):
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model that predicts a rating as the dot product of the user and item factors."""

    users: DataFrame
    items: DataFrame
    rank: int

    def predict(
        self, pairs: DataFrame, ranks: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Add a `prediction` column, which is null for users or items not seen in training.

        For a jointly fitted model, pass `ranks` to get one column per configuration instead. It maps each output
        column name to its configuration's rank, in grid order.
        """
        result_df = pairs
        for key, factors in (("user_id", self.users), ("item_id", self.items)):
            result_df = lookup_join(
                result_df, factors.toDF(key, f"_of_{key}"), [key], "left", probed=pairs
            )
        start = 1
        for name, rank in (ranks or {"prediction": self.rank}).items():
            user_factor, item_factor = (
                F.slice(f"_of_{key}", start, rank) for key in _OPPOSITE_ID_COLUMN
            )
            result_df = result_df.withColumn(
                name, dot_product(user_factor, item_factor, rank)
            )
            start += rank
        return result_df.drop("_of_user_id", "_of_item_id")

    def save(self, path: str) -> "FactorModel":
        """Write the model to a new directory and return the reloaded model."""
        spark = self.users.sparkSession
        factors_by_side = {"users": self.users, "items": self.items}
        run_concurrently(
            spark,
            lambda side: factors_by_side[side].write.parquet(f"{path}/{side}"),
            factors_by_side,
        )
        Folder(spark, path).write_text("model.json", json.dumps({"rank": self.rank}))
        return FactorModel.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        users, items = (
            spark.read.schema(FACTOR_SCHEMA).parquet(f"{path}/{side}")
            for side in ("users", "items")
        )
        return cls(
            users,
            items,
            json.loads(Folder(spark, path).read_text("model.json"))["rank"],
        )


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Fit an ALS model on all of `ratings`. Ids must be non-null and ratings must be finite.

    Each iteration solves for the item factors and then the user factors. An id's normal equations are sums over its
    ratings, so they are built from partial sums and solved once, exactly, however many ratings the id has.
    Regularisation scales with the rating count, as in Zhou et al. (2008).

    The ratings are partitioned into blocks once per side. After that only factors are shuffled, and each is sent to a
    block once, however many of the block's ratings need it.
    """
    return fit_factors_jointly(ratings, [settings])


def fit_factors_jointly(
    ratings: DataFrame, grid: Sequence[FactorSettings], concurrent_fits: int = 1
) -> FactorModel:
    """Run `fit_factors` for several configurations with the same iteration count, sharing passes over the ratings.

    Each id's `features` is the concatenation of its factors for every configuration. The fit uses
    1 / `concurrent_fits` of the cores, leaving the rest for concurrent calls.
    """
    if len({settings.iterations for settings in grid}) != 1:
        raise ValueError(
            f"a joint fit needs settings with the same number of iterations: {grid}"
        )
    id_cols = [F.col(key).cast("long") for key in _OPPOSITE_ID_COLUMN]
    # Aggregate repeated ratings of a user-item pair into one weighted row.
    pairs = materialize(
        ratings.groupBy(id_cols).agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        ),
        "pairs",
    )
    user_side, item_side = _partition_sides(pairs, grid, concurrent_fits)

    fits = [(settings.rank, settings.regularisation) for settings in grid]
    user_factors = (
        pairs.selectExpr("user_id AS id")
        .distinct()
        .withColumn("features", F.concat(*map(_start, grid)))
    )
    for remaining_iterations in reversed(range(grid[0].iterations)):
        item_factors = item_side.solved(user_factors, fits)
        if remaining_iterations % _ITERATIONS_PER_PLAN == 0:
            item_factors = materialize(item_factors, "item-factors")
        user_factors = user_side.solved(item_factors, fits)
    return FactorModel(
        user_factors, item_factors, sum(settings.rank for settings in grid)
    )


def _start(settings: FactorSettings) -> Column:
    noise_exprs = [
        f"hash(id, {settings.seed}, {dim}) / 4e9" for dim in range(1, settings.rank)
    ]
    return F.expr(f"cast(array({', '.join(['1', *noise_exprs])}) AS array<float>)")


@dataclass(frozen=True)
class _Side:
    """The user or item side of the rating pairs, stored as compressed batches (`packs`) partitioned by `block`.

    Only skewed ids (`hot`) span multiple blocks. `routes` maps each opposite-side `id` to every `block` that needs
    its factor. If `routes` is None, all factors are replicated to every block.
    """

    packs: DataFrame
    routes: DataFrame | None
    hot: list[int]
    n_blocks: int

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        key: str,
        hot_ids: list[int],
        n_blocks: int,
        use_routing: bool,
    ) -> "_Side":
        side_df = pairs.selectExpr(
            f"{key} AS id", f"{_OPPOSITE_ID_COLUMN[key]} AS partner", "n", "total"
        )
        block = F.pmod(
            F.hash(
                F.when(F.col("id").isin(hot_ids), F.col("partner")).otherwise(
                    F.col("id")
                )
            ),
            n_blocks,
        )
        sorted_df = side_df.repartitionById(n_blocks, block).sortWithinPartitions(
            "id", "partner"
        )
        packs = sorted_df.mapInArrow(packed, "place bigint, pairs binary").withColumn(
            "block", F.spark_partition_id()
        )
        routes = side_df.select(
            F.col("partner").alias("id"), block.alias("block")
        ).distinct()
        return cls(
            materialize(packs, "packs"),
            materialize(routes, "routes") if use_routing else None,
            hot_ids,
            n_blocks,
        )

    def solved(self, fixed_factors: DataFrame, fits: FitParams) -> DataFrame:
        """Solve for this side's factors (`id`, `features`) while holding the opposite side's factors fixed."""
        if self.routes is None:
            routed_df = fixed_factors.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(self.n_blocks - 1)))
            )
        else:
            routed_df = fixed_factors.hint("shuffle_hash").join(self.routes, "id")
        packs, factors = (
            df.repartitionById(self.n_blocks, "block").groupBy("block")
            for df in (self.packs, routed_df)
        )
        solve_block = partial(block_solutions, fits=fits, split=self.hot)
        solved_df = packs.cogroup(factors).applyInArrow(
            solve_block, f"{FACTOR_SCHEMA}, sums array<double>"
        )
        if not self.hot:
            return solved_df.drop("sums")
        return solved_df.repartition(self.n_blocks, "id").mapInArrow(
            partial(completed, fits=fits), FACTOR_SCHEMA
        )


def _partition_sides(
    pairs: DataFrame, grid: Sequence[FactorSettings], concurrent_fits: int
) -> list[_Side]:
    """Partition the user and item sides into the fewest blocks that keep the cores busy and fit in task memory.

    If the opposite side's factors do not all fit in one task, each block is limited to about as many pairs as a task
    can hold factors, and receives only the factors those pairs need.
    """
    spark, n_pairs = pairs.sparkSession, pairs.count()
    factor_bytes = 8 + 4 * sum(settings.rank for settings in grid)
    max_factors = max(
        1, min(settings.factor_bytes_per_task for settings in grid) // factor_bytes
    )
    n_blocks = max(
        2,
        choose_partition_count(
            spark, n_pairs, 15_000, _PAIRS_PER_BLOCK, concurrent_fits
        ),
    )
    # A hot id must exceed a quarter of a block, so there are fewer than four hot ids per block on average.
    hot_threshold = max(
        *[settings.pairs_per_task for settings in grid],
        min(n_pairs // n_blocks, max_factors) // 4,
    )

    def compute_key_stats(key: str) -> Row:
        hot_ids = F.collect_list(F.when(F.col("count") > hot_threshold, F.col(key)))
        return (
            pairs.groupBy(key)
            .count()
            .agg(F.count("*").alias("n_ids"), hot_ids.alias("hot"))
            .first()
        )

    key_stats = dict(
        zip(
            _OPPOSITE_ID_COLUMN,
            run_concurrently(spark, compute_key_stats, _OPPOSITE_ID_COLUMN),
        )
    )

    def partition_side(key: str) -> _Side:
        use_routing = key_stats[_OPPOSITE_ID_COLUMN[key]].n_ids > max_factors
        n_side_blocks = (
            max(n_blocks, math.ceil(n_pairs / max_factors)) if use_routing else n_blocks
        )
        return _Side.of(pairs, key, key_stats[key].hot, n_side_blocks, use_routing)

    return run_concurrently(spark, partition_side, _OPPOSITE_ID_COLUMN)
