from dataclasses import replace
from datetime import date, datetime

import pytest

from tablework.operators.checks import SchemaMismatch
from tablework.session import session_settings
from tablework.sources.delimited import (
    COLON_DIALECT,
    CSV_DIALECT,
    CSV_NA_DIALECT,
    TSV_DIALECT,
    Dialect,
    read_validated,
    read_delimited,
    write_delimited,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import INF, LONG_MIN, NAN, EDGE_CASE_STRINGS


@pytest.mark.parametrize(
    "dialect",
    [
        CSV_DIALECT,
        CSV_NA_DIALECT,
        TSV_DIALECT,
        COLON_DIALECT,
        replace(TSV_DIALECT, header=False),
    ],
)
def test_edge_case_strings_round_trip(spark, frame, tmp_path, dialect):
    strings = [None, *EDGE_CASE_STRINGS, "first", "last"]
    df = frame(
        "first string, last string",
        [(first, last) for first in strings for last in strings],
    )
    write_delimited(df, f"{tmp_path}/files", dialect)
    null_mapping = {"": None, dialect.null_marker: None}
    expected = [
        (null_mapping.get(first, first), null_mapping.get(last, last))
        for first in strings
        for last in strings
    ]
    assert_same_rows(
        read_delimited(spark, f"{tmp_path}/files", dialect, df.schema), expected
    )


@pytest.mark.usefixtures("cluster_like")
def test_extreme_values_round_trip(spark, frame, tmp_path):
    rows = [
        (LONG_MIN, NAN, date.min, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (None, -INF, date(1582, 10, 10), None),
    ]
    df = frame("id bigint, x double, day date, time timestamp_ntz", rows)
    write_delimited(df, f"{tmp_path}/files")
    assert_same_rows(read_delimited(spark, f"{tmp_path}/files", schema=df.schema), rows)


def test_min_files_splits_single_partition_into_multiple_files(spark, tmp_path):
    write_delimited(
        spark.range(0, 100, numPartitions=1), f"{tmp_path}/files", min_files=4
    )
    assert len(list(tmp_path.glob("files/*.csv"))) == 4
    assert (
        read_delimited(spark, f"{tmp_path}/files/*.csv", schema="id bigint").count()
        == 100
    )


@pytest.mark.parametrize(
    "dialect, header",
    [(CSV_DIALECT, b"a,b\r\n"), (Dialect(header=False, line_end="\r\n"), b"")],
)
def test_reads_crlf_line_endings(spark, tmp_path, dialect, header):
    (tmp_path / "file.csv").write_bytes(header + b"1,x\r\n2,y\r\n")
    assert_same_rows(
        read_delimited(spark, str(tmp_path), dialect, "a int, b string"),
        [(1, "x"), (2, "y")],
    )


@pytest.fixture
def flights(tmp_path) -> str:
    (tmp_path / "flights.csv").write_text("carrier,delay,wind\nAA,5,1.5\nNA,NA,2\n")
    return str(tmp_path / "flights.csv")


def test_column_names_and_types_without_explicit_schema(spark, flights):
    inferred_df = read_delimited(spark, flights, CSV_NA_DIALECT)
    assert inferred_df.dtypes == [
        ("carrier", "string"),
        ("delay", "int"),
        ("wind", "double"),
    ]
    assert_same_rows(inferred_df, [("AA", 5, 1.5), (None, None, 2.0)])
    raw_df = read_delimited(
        spark, flights, replace(CSV_DIALECT, header=False), infer_types=False
    )
    assert (raw_df.dtypes, raw_df.count()) == (
        [("_c0", "string"), ("_c1", "string"), ("_c2", "string")],
        3,
    )


@pytest.mark.parametrize(
    "schema, cause",
    [
        ("carrier string, wind double, delay double", "header"),
        ("carrier string, delay int, wind int", "MALFORMED"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, flights, schema, cause):
    with pytest.raises(Exception, match=cause):
        read_delimited(spark, flights, CSV_NA_DIALECT, schema).collect()


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "header", ["page\trequests\tsite\n", ""], ids=["header", "no header"]
)
@pytest.mark.parametrize(
    "record, complaint",
    [
        ("a\tmany\tmobile", "column 2: expected requests int, found 'many'"),
        ("a\t1", "expected 3 columns, found 2"),
        ("a\t1\tmobile\t", "expected 3 columns, found 4"),
    ],
)
def test_validation_reports_schema_mismatch_in_any_record(
    spark, tmp_path, multiline, header, record, complaint
):
    (tmp_path / "pages.tsv").write_text(
        header + "a\t1\tmobile\n" * 500 + f"{record}\nb\t\t\n"
    )
    with pytest.raises(SchemaMismatch, match=f"pages.tsv does not fit; {complaint}"):
        dialect = replace(TSV_DIALECT, header=bool(header), multiline=multiline)
        read_validated(
            spark, str(tmp_path), dialect, "page string, requests int, site string"
        )


@pytest.mark.parametrize(
    "header, complaint",
    [
        ("carrier,wind,delay", "column 2: expected delay int, found 'wind'"),
        ("carrier,delay", "3 columns, found 2"),
    ],
)
def test_validation_reports_schema_mismatch_in_any_header(
    spark, flights, tmp_path, header, complaint
):
    (tmp_path / "more flights.csv").write_text(f"{header}\n")
    with pytest.raises(SchemaMismatch, match=complaint):
        read_validated(
            spark,
            str(tmp_path),
            CSV_NA_DIALECT,
            "carrier string, delay int, wind double",
        )


@pytest.mark.parametrize(
    "last_text, is_split", [('with "quotes"', True), ("two\nlines", False)]
)
def test_large_file_is_splittable_unless_it_has_multiline_fields(
    spark, frame, tmp_path, last_text, is_split
):
    df = frame(
        "id int, text string", [*((n, "plain") for n in range(5000)), (-1, last_text)]
    )
    write_delimited(df.coalesce(1), f"{tmp_path}/files")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        result_df = read_delimited(spark, f"{tmp_path}/files", schema=df.schema)
        assert (
            result_df.selectExpr("spark_partition_id()").distinct().count() > 1
        ) == is_split
        assert_same_rows(result_df, df)
