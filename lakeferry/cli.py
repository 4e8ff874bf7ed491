"""Move tables, their definitions and file trees to new storage.

The exit status is 1 if any table or file failed, and 2 if the command was refused as a whole.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from lakeferry import commands
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY
from lakeferry.operators.dumps import NEW_LOCATION, OLD_LOCATION
from lakeferry.operators.trees import WORKSPACE_ROOTS
from lakeferry.session import build_session

MANIFEST_HELP = "CSV file with the header name,newLocation"


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not (key and equals):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _table_name(text: str) -> tuple[str, str]:
    database, _, table = text.partition(".")
    if not (database and table):
        raise argparse.ArgumentTypeError(f"expected database.table, not {text!r}")
    return database, table


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, shape: str, purpose: str
) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=shape, help=purpose
    )


def _session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    _add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")


def _add_mount_options(parser: argparse.ArgumentParser) -> None:
    _add_key_value_option(
        parser,
        "--mount",
        "OLD=NEW",
        "reach locations through a mount, as in s3a://=/mnt/",
    )
    _add_key_value_option(
        parser,
        "--mount-point",
        "ADDRESS=FOLDER",
        "where an address leads: dbfs:/=/dbfs",
    )


def _catalog_options(parser: argparse.ArgumentParser) -> None:
    _add_mount_options(parser)
    parser.add_argument(
        "--storage-root", help="rehearse: put every location below this folder"
    )
    parser.add_argument(
        "--database-prefix", default="", help="rehearse: prefix every database"
    )


def _many_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="tables handled at a time",
    )
    _catalog_options(parser)


def _one_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "table", type=_table_name, help="source table as database.table"
    )
    parser.add_argument("location", help="location of its copy")
    _catalog_options(parser)


def _log_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--log-database", default="migration")
    parser.add_argument("--log-table", default="tracking_log")
    parser.add_argument(
        "--log-location", required=required, help="folder that both sides reach"
    )


def _folder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder to read")
    parser.add_argument("target", help="folder to write")
    _add_mount_options(parser)


def _report_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--report", help="new folder for every file's outcome, as Parquet"
    )


def _tree_options(parser: argparse.ArgumentParser) -> None:
    _folder_options(parser)
    parser.add_argument(
        "--root", action="append", help=f"instead of {' '.join(WORKSPACE_ROOTS)}"
    )


def _tasks_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tasks", type=int, help="number of copy tasks; by default set by size"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder in which to keep the place"
    )
    parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="lakeferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *options: Callable, **more) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, **more
        )
        sub.set_defaults(run=run)
        for add_options in (*options, _session_options):
            add_options(sub)
        return sub

    sub = command(commands.migrate, _log_options, _many_table_options)
    sub.add_argument("manifest", help=MANIFEST_HELP)
    sub.add_argument(
        "--again", action="store_true", help="also copy what the log shows as copied"
    )
    sub.add_argument(
        "--no-overwrite", action="store_true", help="refuse targets with content"
    )
    sub.add_argument(
        "--rewrite", action="store_true", help="write rows anew, never copy files"
    )
    sub.add_argument(
        "--verify", action="store_true", help="compare each copy with its source"
    )

    sub = command(commands.bootstrap, _log_options, _many_table_options)
    sub.add_argument(
        "--exclude", default="", help="comma-separated database.table names"
    )

    sub = command(commands.views, _many_table_options)
    sub.add_argument("data_dir", help="folder of an inventory of the source")

    sub = command(commands.restore, _many_table_options)
    sub.add_argument("dumps", help="folder of dumps that point at the new storage")

    sub = command(commands.clone, _many_table_options)
    sub.add_argument("manifest", help=MANIFEST_HELP)
    sub.add_argument("location", help="folder for the clones")
    sub.add_argument("--database", default="migration", help="database for the clones")

    sub = command(commands.refresh, _one_table_options)
    sub.add_argument(
        "--changed", required=True, help="SQL condition that holds for changed rows"
    )

    command(commands.verify, _one_table_options)
    command(commands.export_files, _tree_options, _tasks_option, _report_option)
    command(commands.import_files, _tree_options, _tasks_option, _report_option)

    sub = command(commands.rewrite_dumps, _folder_options, _report_option)
    sub.add_argument("--find", default=OLD_LOCATION)
    sub.add_argument("--replacement", default=NEW_LOCATION)

    sub = command(commands.workspace, _many_table_options)
    sub.add_argument("move", help="JSON file with the fields of WorkspaceMove")
    sub.add_argument(
        "--destination-prefix", required=True, help="prefix of the new databases"
    )

    command(commands.follow_table, _one_table_options, _stream_options)
    command(commands.follow_files, _tree_options, _stream_options)

    sub = command(commands.follow_log, _log_options, _catalog_options, _stream_options)
    sub.add_argument("output", help="folder for the stored views")

    sub = command(commands.inventory, _many_table_options)
    _log_options(sub, required=False)
    sub.add_argument("data_dir", help="new folder for the inventory")
    sub.add_argument("--database", action="append", help="instead of all databases")
    sub.add_argument(
        "--storage", action="append", default=[], help="folder whose files to list"
    )
    sub.add_argument("--manifest", help=MANIFEST_HELP)
    sub.add_argument(
        "--files", help="workspace whose folder trees to take in, with their bytes"
    )
    sub.add_argument("--staging", help="staging place to take in, with its bytes")
    sub.add_argument("--dumps", help="tree of dumped definitions to take in")

    queries = dict(sorted(commands.inventory_queries().items()))
    listed = "\n".join(f"  {name}: {query.__doc__}" for name, query in queries.items())
    sub = command(
        commands.query,
        epilog=f"queries:\n{listed}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=queries, metavar="name")
    sub.add_argument("data_dir", help="folder of the inventory")
    _add_key_value_option(sub, "--set", "NAME=VALUE", "a parameter of the query")
    sub.add_argument("--save", help="new folder for the whole result, as Parquet")
    sub.add_argument(
        "--rows", type=int, default=40, help="rows to print without --save"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    try:
        return 0 if args.run(build_session(args.master, dict(args.conf)), args) else 1
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"lakeferry: {error}", file=sys.stderr)
        return 2
