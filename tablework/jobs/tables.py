"""Schemas and readers for the tables in a data directory, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.sources.storage import Folder
from tablework.streaming.queues import ENVELOPE_SCHEMA
from tablework.streaming.sources import stream_files

# Weather metrics recorded at both the origin and destination airports of a flight.
WEATHER_METRICS = (
    "relative_humidity",
    "altimeter",
    "dry_bulb_celsius",
    "wind_speed",
    "visibility",
    "dew_point_celsius",
)
WEATHER_COLUMNS = tuple(
    f"{metric}_{airport}"
    for airport in ("origin", "dest")
    for metric in WEATHER_METRICS
)

# arrival_time is in epoch milliseconds at the collector, creation_time in epoch nanoseconds on the phone.
READING_SCHEMA = (
    "reading_id bigint, arrival_time bigint, creation_time bigint, device string, sample_index bigint, model string, "
    "user_name string, geolocation struct<city:string,country:string>, gt string, x double, y double, z double"
)
INVOICE_SCHEMA = (
    "invoice_no bigint, stock_code string, description string, quantity int, invoice_date string, "
    "unit_price double, customer_id bigint, country string"
)

SCHEMAS = {
    "activity_events": f"{READING_SCHEMA}, feed string, file_no int",
    "airline_codes": "airline_name string, airline_code string, designator int, alliance string",
    "country_codes": "english_short_name string, alpha2_code string, alpha3_code string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "flights": (
        "flight_id bigint, flight_year int, flight_month int, day_of_month int, day_of_week int, "
        "unique_carrier string, flight_num int, tail_num string, origin string, dest string, crs_dep_time int, "
        "crs_arr_time int, actual_elapsed_time int, dep_delay int, arr_delay int, distance_miles int, "
        "cancelled int, diverted int, arr_del15 int, "
        + ", ".join(f"{name} double" for name in WEATHER_COLUMNS)
    ),
    "hub_messages": ENVELOPE_SCHEMA,
    "invoice_lines": f"{INVOICE_SCHEMA}, load_name string",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "order_history": (
        "rowguid string, sales_order_id bigint, product_id bigint, order_qty int, unit_price_discount float, "
        "modified_date timestamp_ntz"
    ),
    "pagecounts": "project string, article string, requests int, bytes_served bigint, captured_at string, site string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "people": (
        "first_name string, middle_name string, last_name string, gender string, birth_date date, salary int, "
        "ssn string"
    ),
    "products": (
        "product_id bigint, category string, brand string, model string, price double, processor string, "
        "screen_size string, display string"
    ),
    "sentiment_lexicon": "word string, weight double",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table with its declared schema or a subset of it, avoiding a schema inference job."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each known table in `data_dir` and return the view names."""
    folder = Folder(spark, data_dir)
    table_names = [name for name in SCHEMAS if folder.exists(f"{name}.parquet")]
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return table_names


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, without copying it."""
    # A streaming source path must be a directory or a glob. The braces make it a glob, so single files work too.
    return stream_files(
        spark, f"{data_dir}/{{{name}.parquet}}", "parquet", SCHEMAS[name]
    )


def read_queue(spark: SparkSession, data_dir: str, hub: str) -> DataFrame:
    """Read one queue's messages from `hub_messages`."""
    return read_table(spark, data_dir, "hub_messages").filter(F.col("hub") == hub)


def stream_queue(spark: SparkSession, data_dir: str, hub: str) -> DataFrame:
    """Stream one queue from `hub_messages`, starting at its earliest message."""
    return stream_table(spark, data_dir, "hub_messages").filter(F.col("hub") == hub)
