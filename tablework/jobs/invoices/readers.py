"""Read the invoice table by its registered name in SQL, or as a streaming source."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.jobs.invoices.loads import Deliveries, new_invoice_table
from tablework.jobs.tables import read_table
from tablework.streaming.control import StreamRun, await_termination
from tablework.streaming.sinks import append_to_files, read_output_files
from tablework.versioned import TableNames, VersionedTable, compact, delete_rows
from tablework.versioned.table import ROWS_CHANGED
from tablework.workspace import make_unique_path

_VERSION_COMPARISON_SQL = """
SELECT stock_code,
    count_if(state = 'v0') AS rows_v0, count_if(state = 'v1') AS rows_v1, count_if(state = 'latest') AS rows_latest,
    sum(quantity) FILTER (WHERE state = 'v0') AS quantity_v0,
    sum(quantity) FILTER (WHERE state = 'v1') AS quantity_v1,
    sum(quantity) FILTER (WHERE state = 'latest') AS quantity_latest
FROM (
    SELECT 'v0' AS state, stock_code, quantity FROM shop_invoices_v0
    UNION ALL SELECT 'v1', stock_code, quantity FROM shop_invoices_v1
    UNION ALL SELECT 'latest', stock_code, quantity FROM shop_invoices
)
GROUP BY stock_code
"""


def invoice_named_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count and quantity per stock code across three versions, queried by table name in a new session."""
    batches = Deliveries(spark, data_dir)
    table = new_invoice_table(spark)
    registry_path = make_unique_path(spark, "names")
    table.overwrite(batches.of("initial"))
    TableNames(spark, registry_path).register("shop_invoices", table)
    table.append(batches.all_but("initial"))
    delete_rows(table, F.col("quantity") < 0)
    report_path = make_unique_path(spark, "version-report")
    TableNames(spark.newSession(), registry_path).sql(
        _VERSION_COMPARISON_SQL
    ).write.parquet(report_path)
    return spark.read.parquet(report_path)


def copy_new_lines(
    table: VersionedTable, run: StreamRun, run_no: int, skip_changes: bool = False
) -> bool:
    """Run one incremental copy of newly appended invoice lines to `run.output`, tagged with `run_no`.

    Return False if the stream stops at a version that updates or deletes rows. Set `skip_changes` to skip those.
    """
    lines = table.read_stream(skip_changes=skip_changes).withColumn(
        "run_no", F.lit(run_no)
    )
    try:
        await_termination(append_to_files(lines, run))
    except StreamingQueryException as exc:
        if ROWS_CHANGED not in str(exc):
            raise
        return False
    return True


def invoice_table_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines copied by four streaming runs as the source table is appended to, compacted and overwritten.

    The third run fails at the overwrite; the fourth skips it with `skip_changes`.
    """
    table = new_invoice_table(spark)
    run = StreamRun("followed_invoices", make_unique_path(spark, "invoice-copy"))

    def read_batch(load_name: str) -> DataFrame:
        return read_table(spark, data_dir, "invoice_lines").filter(
            F.col("load_name") == load_name
        )

    table.overwrite(read_batch("initial"))
    copy_new_lines(table, run, 1)
    table.append(read_batch("append"))
    compact(table, all_files=True)
    copy_new_lines(table, run, 2)
    table.overwrite(read_batch("upsert"))
    table.append(read_batch("increment"))
    copy_new_lines(table, run, 3)
    copy_new_lines(table, run, 4, skip_changes=True)
    return read_output_files(spark, run)
