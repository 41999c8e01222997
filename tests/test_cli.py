import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import tablework
from tablework.cli import main
from tablework.jobs.flights.loads import flight_warehouse_export
from tablework.jobs.invoices.loads import Deliveries
from tablework.jobs.people.cleaning import people_dedup
from tablework.jobs.tables import read_queue, read_table
from tablework.sources.delimited import (
    COLON_DIALECT,
    CSV_DIALECT,
    CSV_NA_DIALECT,
    write_delimited,
)
from tablework.sources.json_lines import write_json_lines
from tablework.streaming.queues import append_to_capture
from tests.comparing import assert_same_rows


@pytest.fixture
def command(spark, capsys, tmp_path, odd_dir):
    """Return a CLI runner that captures stdout. `@` expands to a temp directory and `DATA` to the tables directory."""

    def run_cli(command_line: str) -> str:
        main(
            [
                arg.replace("@", f"{tmp_path}/").replace("DATA", odd_dir)
                for arg in shlex.split(command_line)
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_unknown_query_exits_with_error():
    arguments = [sys.executable, "-m", "tablework", "run", "no_such_query", "folder"]
    result = subprocess.run(
        arguments,
        cwd=Path(tablework.__file__).parents[1],
        capture_output=True,
        text=True,
    )
    assert result.returncode != 0 and "tablework list" in result.stderr


def test_list_run_sql_and_profile_commands(spark, command, tmp_path):
    assert "movies_per_year: The number of movies" in command("list")
    command("run movies_per_year DATA --output @years")
    n_movies = spark.read.parquet(f"{tmp_path}/years").toPandas().n_movies.sum()
    assert f" {n_movies}|" in command("sql 'SELECT count(*) FROM movies' DATA")
    assert "movie_year" in command("profile @years")


def test_log_run_prints_log_path(spark, command):
    log_path = command("log-run @log --ran-by nightly").strip()
    assert spark.read.parquet(log_path).first().ran_by == "nightly"


def test_load_and_export_commands(spark, command, odd_dir, tmp_path):
    for name, dialect in {
        "flights": CSV_NA_DIALECT,
        "people": COLON_DIALECT,
        "products": CSV_DIALECT,
    }.items():
        write_delimited(read_table(spark, odd_dir, name), f"{tmp_path}/{name}", dialect)
    command("export-flights @flights @extract")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/extract"),
        flight_warehouse_export(spark, odd_dir),
    )
    command("dedup-people @people @distinct")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/distinct"), people_dedup(spark, odd_dir)
    )
    for subcommand, name in {
        "load-flights": "flights",
        "load-catalog": "products",
    }.items():
        n_rows = read_table(spark, odd_dir, name).count()
        assert command(
            f"{subcommand} @{name}/*.csv loaded.{name} @loaded-{name}"
        ).startswith(f"{n_rows} {name}")


def test_versioned_table_lifecycle(spark, command, odd_dir, tmp_path):
    deliveries = Deliveries(spark, odd_dir)
    for name in ("initial", "append"):
        write_delimited(deliveries.of(name), f"{tmp_path}/{name}")
    deliveries.of("upsert").write.parquet(f"{tmp_path}/upsert")
    write_commands = [
        "load-invoices @table @initial @append",
        "table-merge @table @upsert invoice_no stock_code --rejects @rejects",
        "table-delete @table 'quantity < 0'",
        "table-compact @table --order-by stock_code",
        "table-zorder @table stock_code customer_id",
    ]
    for version, command_line in enumerate(write_commands, start=1):
        assert command(command_line).startswith(f"version {version} of")
    command("table-read @table --version 0 --output @first")
    assert (
        spark.read.parquet(f"{tmp_path}/first").count()
        == deliveries.of("initial").count()
    )
    assert "stock_code" in command("table-read @table --as-of 9999-01-01T00:00")
    assert "delete" in command("table-history @table")
    assert "size_bytes" in command("table-detail @table")
    assert ".parquet" not in command("table-unneeded-files @table")


def test_rerunning_incremental_jobs_reads_no_new_rows(
    spark, command, odd_dir, tmp_path
):
    readings_df = read_table(spark, odd_dir, "activity_events")
    orders_df = read_queue(spark, odd_dir, "orders")
    write_json_lines(readings_df, f"{tmp_path}/inbox")
    append_to_capture(orders_df, f"{tmp_path}/capture")
    command("train-delay-model DATA/flights.parquet @model --iterations 2")
    inputs_by_command = {
        "land-readings @inbox @home": readings_df,
        "upsert-orders @capture DATA/products.parquet @orders @home": orders_df,
        "score-flights DATA/flights.parquet @model @home": read_table(
            spark, odd_dir, "flights"
        ),
    }
    for command_line, input_df in inputs_by_command.items():
        assert f"read {input_df.count()} new rows" in command(command_line)
        assert "read 0 new rows" in command(command_line)
    refine_command = "refine-readings @inbox DATA/country_codes.parquet @home"
    assert command(refine_command) == command(refine_command)
