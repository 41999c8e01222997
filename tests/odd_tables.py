"""Build a data directory of regular rows mixed with edge cases. All added rows are synthetic test data."""

import json
from datetime import date, datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablework.jobs.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    '"',
    '""',
    'a,"b":\tc',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#comment",
    "Ünï 𝐀 😀",
    "50%20/x=y*{z}",
    "__HIVE_DEFAULT_PARTITION__",
    "long " * 600,
]

_EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.int64(): [0, -1, LONG_MAX, LONG_MAX - 1, LONG_MIN],
    pa.float32(): [NAN, INF, 0.0],
    pa.float64(): [NAN, INF, -INF, 0.0, -0.0, -2.5],
    pa.date32(): [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
    pa.timestamp("us"): [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
        datetime(1500, 1, 1),
    ],
}

_UNIQUE_KEY_TABLES = {
    "product_id": "products",
    "movie_id": "movies",
    "flight_id": "flights",
    "rowguid": "order_history",
}
_UNIQUE_KEY_TABLES |= {
    "c_custkey": "customer",
    "p_partkey": "part",
    "vec_id": "embeddings",
    "sequence_number": "hub_messages",
}
_NON_NULL_COLUMNS = {
    "activity_events": {"feed", "file_no"},
    "events": {"event_id"},
    "flights": {"flight_year", "flight_month", "day_of_month"},
    "hub_messages": {"hub", "enqueued_time"},
    "invoice_lines": {"load_name"},
    "lineitem": {"l_orderkey"},
    "movie_ratings": {"user_id", "movie_id"},
    "order_history": {"sales_order_id"},
}
_STATIC_TABLES = ("airline_codes", "country_codes")

MALFORMED_BODIES = [
    b"",
    b" ",
    b"null",
    b"[{}]",
    b'{"text":"cut',
    b'{"a":1} x',
    b'{"a":1}{"a":2}',
    b'{"text":"\xff"}',
]


def _make_message(hub: str, **fields) -> dict:
    return {"hub": hub, "body": json.dumps(fields, indent=1).encode()}


def _get_edge_case_overrides(table_name: str) -> list[dict]:
    """Return table-specific row overrides for edge cases that the generic per-column values do not cover."""
    order = {
        "ProductID": 1,
        "OrderQty": 2,
        "UnitPriceDiscount": 0.1,
        "ModifiedDate": "2024-03-10 02:30:00",
    }
    return {
        "activity_events": [
            {"geolocation": {"city": None, "country": None}},
            *(
                {"arrival_time": millis}
                for millis in (
                    253402300799999 - 3_600_000,
                    253402300800000,
                    -62135596800001,
                )
            ),
        ],
        "embeddings": [
            {"embedding": vector}
            for vector in ([], [1.0] * 63, [NAN] * 64, [None] * 64, [0.0] * 64)
        ],
        "hub_messages": [
            *(
                {"hub": hub, "body": body}
                for hub in ("orders", "posts", "activity")
                for body in MALFORMED_BODIES
            ),
            *(_make_message(hub) for hub in ("orders", "flights", "posts", "activity")),
            *(
                _make_message("orders", **{**order, "rowguid": key, "OrderQty": n})
                for n in (1, 2)
                for key in ("new", None)
            ),
            _make_message("orders", **{**order, "rowguid": "new", "ProductID": -5}),
            _make_message(
                "posts",
                timestamp="2024-03-10 02:30:59",
                text="𝐀good GOOD_bad İgood great2 slowly 😀awful",
            ),
            _make_message("posts", timestamp="2024-02-30 10:00:00", text=""),
            _make_message("posts", timestamp="2024-03-01 24:00:00", text="love"),
            _make_message(
                "activity",
                Arrival_Time=-1,
                Creation_Time=-1,
                x="n/a",
                geolocation={"PostalCode": "007"},
            ),
        ],
        "invoice_lines": [
            *(
                {
                    "invoice_no": 1,
                    "stock_code": "22301",
                    "country": c,
                    "load_name": "initial",
                }
                for c in ("", None, "A")
            ),
            {
                "invoice_no": 1,
                "stock_code": "22301",
                "country": "Côte d'Or",
                "quantity": None,
                "load_name": "upsert",
            },
            *(
                {"invoice_no": 2, "stock_code": "FEE", "load_name": load}
                for load in ("append", "upsert", "upsert")
            ),
            {"stock_code": "12345\n"},
        ],
        "movies": [
            *(
                {"title": title}
                for title in (
                    "A (B) (1999) ",
                    "A (1999) (B)",
                    "A (1999-)",
                    "A (١٩٩٩)",
                    "A (1999))",
                )
            ),
            {"genres": "|Drama||Drama| "},
        ],
        "pagecounts": [
            *(
                {"captured_at": text}
                for text in (
                    "2024-03-10T02:00:00",
                    "2024-01-01T00:00:00\n",
                    "2024-1-1T0:0:0",
                )
            ),
            *(
                {"project": "en", "article": text}
                for text in ("Martha_Washington", "MarthaXWashington")
            ),
        ],
        "people": [
            {"ssn": ssn}
            for ssn in ("9-0-0-1-2-3-4-5-6", "900123456\n", "90012345", "---")
        ],
    }.get(table_name, [])


def _add_edge_case_rows(name: str, table: pa.Table) -> pa.Table:
    key_fields = [
        field for field in table.schema if _UNIQUE_KEY_TABLES.get(field.name) == name
    ]
    nullable = [
        f.name
        for f in table.schema
        if f not in key_fields and f.name not in _NON_NULL_COLUMNS.get(name, ())
    ]
    overrides = [
        {f.name: value}
        for f in table.schema
        if f not in key_fields
        for value in _EDGE_CASE_VALUES.get(f.type, [])
    ]
    overrides += [
        *({column: None} for column in nullable),
        dict.fromkeys(nullable),
        *_get_edge_case_overrides(name),
    ]

    source_rows = table.to_pylist()
    added_rows = [
        row | override for row, override in zip(cycle(source_rows), overrides)
    ]
    added_rows += [
        dict(source_rows[1]) for _ in range((len(source_rows) + len(added_rows)) // 2)
    ]
    for field in key_fields:
        for offset, row in enumerate(added_rows):
            row[field.name] = (
                str(offset) if field.type == pa.string() else LONG_MAX - offset
            )
    return pa.Table.from_pylist(source_rows + added_rows, table.schema)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in `source_dir`, adding extreme values, nulls and skew (a third of the rows copy one row).

    Each table is split round-robin across several files, with enough message files to span multiple batches.
    """
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        table = table if name in _STATIC_TABLES else _add_edge_case_rows(name, table)
        table_dir = target_dir / f"{name}.parquet"
        n_files = 20 if name == "hub_messages" else 3
        table_dir.mkdir()
        for part in range(n_files):
            pq.write_table(
                table.take(list(range(part, len(table), n_files))),
                table_dir / f"part-{part}.parquet",
            )
