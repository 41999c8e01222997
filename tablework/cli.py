"""Command-line interface for manual and scheduled runs. Failed commands exit with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tablework import commands
from tablework.jobs import find_queries
from tablework.session import build_session

_HELP = {
    "query": "a name from 'tablework list'",
    "data_dir": "a folder of tables, each stored as <name>.parquet",
    "output": "write all rows to this new Parquet folder instead of showing the first ones",
    "home": "the folder for the stream's position and output; use the same one to resume",
    "every": "keep running at an interval like '3 seconds' instead of stopping when all input is handled",
    "rejects": "set ambiguous source rows aside in this folder instead of failing",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        for name, query in find_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return
    if command is commands.run and arguments["query"] not in find_queries():
        parser.error(f"there is no query {arguments['query']!r}; see 'tablework list'")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablework").setLevel(logging.INFO)
    command(SparkSession.getActiveSession() or build_session(), **arguments)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in `commands`."""
    parser = argparse.ArgumentParser(
        prog="tablework", description="Table, stream and model jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    subcommands.add_parser("list", help="List the queries.").set_defaults(command=None)
    for name, command in vars(commands).items():
        if (
            inspect.isfunction(command)
            and inspect.getmodule(command) is commands
            and not name.startswith("_")
        ):
            summary = _get_doc_summary(command)
            _add_arguments(
                subcommands.add_parser(
                    name.replace("_", "-"), help=summary, description=summary
                ),
                command,
            )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add the command's required parameters as positional arguments and those with defaults as options."""
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        argument_kwargs = {
            "help": _HELP.get(name),
            "type": int if parameter.annotation in (int, int | None) else str,
            "nargs": "+" if parameter.annotation == Sequence[str] else None,
        }
        if parameter.default is parameter.empty:
            parser.add_argument(name, **argument_kwargs)
        else:
            parser.add_argument(
                "--" + name.replace("_", "-"),
                default=parameter.default,
                **argument_kwargs,
            )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
