"""Run a corpus operator over the tables of a data folder, and write its report as Parquet."""

import argparse

from tablework.jobs import collect_queries
from tablework.llm import queries
from tablework.session import build_session


def main() -> None:
    queries_by_name = collect_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tablework.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="a folder of tables, each stored as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
