import pytest

from tablework.operators.compare import have_same_rows
from tablework.operators.sampling import with_random_split, split_by_hash, is_sampled

WEIGHTS = {"train": 3, "validation": 1, "test": 1}
EXPECTED_SPLIT_SIZES = pytest.approx(
    {"train": 36_000, "validation": 12_000, "test": 12_000}, rel=0.04
)


def test_hash_split_depends_on_data_and_seed_but_not_partitioning(spark):
    def assign_split(df, seed):
        return df.withColumn("part", split_by_hash(["id"], WEIGHTS, seed))

    df = spark.range(60_000)
    assert (
        dict(assign_split(df, 1).groupBy("part").count().collect())
        == EXPECTED_SPLIT_SIZES
    )
    assert have_same_rows(assign_split(df, 1), assign_split(df.repartition(5), 1))
    assert not have_same_rows(assign_split(df, 1), assign_split(df, 2))


@pytest.mark.parametrize("chance", [0, 0.1, 1])
def test_sample_size_matches_fraction(spark, chance):
    n_sampled = spark.range(60_000).filter(is_sampled(["id"], chance, seed=1)).count()
    assert n_sampled == pytest.approx(60_000 * chance, rel=0.05)


def test_random_split_preserves_proportions_with_duplicate_rows(spark):
    df = spark.range(60_000).selectExpr("if(id < 25001, NULL, id % 9000) AS key")
    split_df = with_random_split(df, "part", WEIGHTS, seed=1)
    assert dict(split_df.groupBy("part").count().collect()) == EXPECTED_SPLIT_SIZES
    assert have_same_rows(split_df.drop("part"), df)
    assert have_same_rows(
        split_df, with_random_split(df.repartition(5), "part", WEIGHTS, seed=1)
    )


@pytest.mark.parametrize("weights", [{}, {"a": 1, "b": 0}])
def test_weights_must_be_positive(weights):
    with pytest.raises(ValueError, match="positive"):
        split_by_hash(["id"], weights, seed=1)
