import pytest

from tablework.functions.names import as_schema
from tablework.plans.explain import summarize_plan
from tablework.sources.catalog import (
    register_external_table,
    describe_table,
    drop_external_table,
    ensure_database,
    save_table,
)
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def without_database(spark):
    yield
    spark.sql("DROP DATABASE IF EXISTS shop CASCADE")


def test_save_table_creates_database_and_overwrites_table(spark, frame):
    save_table(spark.range(5), "shop.items")
    assert_same_rows(save_table(frame("name string", [["a"]]), "shop.items"), [("a",)])
    assert spark.catalog.getTable("shop.items").tableType == "MANAGED"


def test_external_table_uses_given_location_and_retains_data_after_drop(
    spark, frame, tmp_path
):
    df = frame("id int, Location string", [(1, "north"), (2, None)])
    for _ in range(2):
        save_table(df, "shop.items", str(tmp_path), partition_by=["Location"])
    metadata = describe_table(spark, "shop.items")
    assert (metadata.columns, metadata.location.endswith(str(tmp_path))) == (
        df.dtypes,
        True,
    )
    assert (
        "north"
        in summarize_plan(
            spark.table("shop.items").filter("Location = 'north'")
        ).partition_filters[0]
    )
    spark.sql("DROP TABLE shop.items")
    assert_same_rows(spark.sql(f"SELECT * FROM parquet.`{tmp_path}`"), df)


def test_external_table_can_be_registered_before_or_after_data_is_written(
    spark, tmp_path
):
    ensure_database(spark, "shop")
    assert register_external_table(
        spark, "shop.early", str(tmp_path), as_schema("id bigint")
    ).isEmpty()
    spark.range(3).write.insertInto("shop.early")
    assert_same_rows(
        register_external_table(spark, "shop.late", str(tmp_path)), spark.range(3)
    )


def test_external_table_recovers_partitions_and_retains_data_after_drop(
    spark, tmp_path
):
    df = spark.range(6).selectExpr("struct(id) AS nested", "int(id % 3) AS part")
    df.write.parquet(f"{tmp_path}/folder", partitionBy="part")
    save_table(df, "shop.owned")
    for _ in range(2):
        assert_same_rows(
            register_external_table(spark, "shop.divided", f"{tmp_path}/folder"), df
        )
        drop_external_table(spark, "shop.divided")
    with pytest.raises(ValueError, match="not an external table"):
        drop_external_table(spark, "shop.owned")
