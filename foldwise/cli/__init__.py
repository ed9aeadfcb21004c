"""Command-line interface with one subcommand per job."""

import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from types import ModuleType

import foldwise
from foldwise.cli import health, ratings, tables
from foldwise.cli.commands import Command
from foldwise.errors import DataError
from foldwise.session import build_session

COMMANDS = (*ratings.COMMANDS, *health.COMMANDS, *tables.COMMANDS)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser(
    package: ModuleType = foldwise, commands: Sequence[Command] = COMMANDS
) -> ArgumentParser:
    """Build a package's CLI parser. Each subcommand sets ``job``, called as ``job(spark, args)``."""
    parser = ArgumentParser(prog=package.__name__, description=package.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    kv_options = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **kv_options)
    parser.add_argument(
        "--option", help="an option for topics and streamed folders", **kv_options
    )
    parser.add_argument(
        "--save", metavar="TABLE", help="write the result to a new Parquet table"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show of an unsaved result"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in commands:
        command.add_to(subparsers)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> int:
    """Run one command. Return exit code 1 if the data is invalid or the output already exists."""
    args = (parser or build_parser()).parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = args.job(spark, args)
    except (DataError, FileExistsError) as error:
        print(f"foldwise: {error}", file=sys.stderr)
        return 1
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0
