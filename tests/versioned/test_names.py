import pytest

from tablework.versioned import TableNames
from tests.comparing import assert_same_rows


def test_table_name_persists_across_sessions_and_reflects_new_commits(
    spark, table, other_writer, lines, tmp_path
):
    table.overwrite(lines((1, "Peru", 1)))
    TableNames(spark, f"{tmp_path}/names").register("Shop_Lines", table)
    catalog = TableNames(spark.newSession(), f"{tmp_path}/names")
    for n_rows in (2, 3):
        other_writer.append(lines((n_rows, "Peru", 1)))
        counts_df = catalog.sql(
            "SELECT count(*), (SELECT count(*) FROM shop_lines_v0) FROM SHOP_LINES"
        )
        assert_same_rows(counts_df, [(n_rows, 1)])


def test_dropping_table_name_preserves_data(spark, table, lines, tmp_path):
    catalog = TableNames(spark, f"{tmp_path}/names")
    table.overwrite(lines((1, "Peru", 1)))
    catalog.register("lines", table)
    catalog.drop("lines")
    with pytest.raises(LookupError, match="no table is called lines"):
        catalog.open("lines")
    catalog.register("lines", table)
    assert catalog.open("lines").read().count() == 1


@pytest.mark.parametrize("name", ["", "../lines", "two words", "lines_v2", "2lines"])
def test_register_rejects_invalid_table_names(spark, table, tmp_path, name):
    with pytest.raises(ValueError, match="a name is"):
        TableNames(spark, str(tmp_path)).register(name, table)
