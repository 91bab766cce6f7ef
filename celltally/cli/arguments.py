"""The commands and the settings that each one takes."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from celltally import catalog
from celltally.cli import commands
from celltally.cli.settings import PASSWORD_ENV_VAR
from celltally.storage.database import Tables

Options = Callable[[ArgumentParser], None]


def instant(text: str) -> datetime:
    """An ISO date and time, in UTC unless it names an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_TIMESTAMP_ARG_OPTIONS = {"type": instant, "metavar": "ISO_TIME"}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="celltally", description="Usage analytics for mobile networks."
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable, *groups: Options) -> ArgumentParser:
        summary = run.__doc__.splitlines()[0]
        name = run.__name__.replace("_", "-")
        command = choices.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        for add_options in groups:
            add_options(command)
        return command

    provision = add(commands.provision, _warehouse)
    provision.add_argument(
        "--users", required=True, help="Parquet table of the users to load"
    )
    add(commands.speed_layer, _warehouse, _messages, _trigger)
    batch = add(commands.batch_layer, _warehouse, _hours)
    batch.add_argument(
        "--pending", action="store_true", help="only hours changed since their run"
    )
    add(commands.daily_cycle, _warehouse, _messages, _cutoff)
    serve = add(commands.serve, _warehouse, _output)
    serve.add_argument(
        "--cutover",
        required=True,
        help="first hour of live totals",
        **_TIMESTAMP_ARG_OPTIONS,
    )
    add(commands.backfill, _warehouse)
    add(commands.merge_late, _warehouse, _messages, _output)
    add(commands.sync_users, _warehouse, _changes)

    inputs = (_warehouse, _messages, _changes, _parameters, _output)
    add(commands.monitor, _make_job_name_argument(catalog.MONITORS), *inputs, _trigger)
    add(
        commands.report,
        _make_job_name_argument(catalog.REPORTS),
        *inputs,
        _store,
        _hours,
    )

    add(commands.compact, _warehouse, _store, _hours, _output)
    add(commands.refile, _warehouse, _store, _output)
    add(commands.refill, _warehouse, _store, _messages, _output)
    add(commands.mend, _warehouse, _output)
    add(commands.expire, _warehouse, _store, _cutoff)
    add(commands.erase, _warehouse, _store, _changes, _output)

    query = add(
        commands.query, _make_job_name_argument(catalog.snapshot_queries()), _output
    )
    query.add_argument(
        "--snapshot", required=True, help="folder with the four input tables"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _key_value_arg_options(meaning: str) -> dict:
    return dict(
        type=_pair, action="append", default=[], metavar="KEY=VALUE", help=meaning
    )


def _make_job_name_argument(names: Collection[str]) -> Options:
    def add_name(command: ArgumentParser) -> None:
        command.add_argument(
            "name", choices=names, metavar="NAME", help=", ".join(names)
        )

    return add_name


def _warehouse(command: ArgumentParser) -> None:
    group = command.add_argument_group("warehouse")
    group.add_argument(
        "--root", required=True, help="storage root of archives and checkpoints"
    )
    group.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="without one, tables are Parquet under the root",
    )
    group.add_argument(
        "--database-user", help=f"the password comes from ${PASSWORD_ENV_VAR}"
    )
    group.add_argument(
        "--database-option",
        **_key_value_arg_options("an option of Spark's JDBC source"),
    )
    group.add_argument(
        "--connections", type=int, default=8, help="at once, to the database"
    )
    tables = Tables()
    for flag, table in (
        ("--users-table", tables.users),
        ("--live-table", tables.live_totals),
        ("--hourly-table", tables.hourly_totals),
        ("--alerts-table", tables.alerts),
    ):
        group.add_argument(
            flag, default=table.name, metavar="NAME", help="default: %(default)s"
        )


def _messages(command: ArgumentParser) -> None:
    group = command.add_argument_group("messages")
    source = group.add_mutually_exclusive_group()
    source.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="Kafka bootstrap servers"
    )
    source.add_argument(
        "--messages", metavar="FOLDER", help="Parquet files in place of a topic"
    )
    group.add_argument("--topic")
    group.add_argument(
        "--kafka-option", **_key_value_arg_options("an option of Spark's Kafka source")
    )


def _changes(command: ArgumentParser) -> None:
    command.add_argument(
        "--changes", metavar="FOLDER", help="Parquet files of user changes"
    )


def _trigger(command: ArgumentParser) -> None:
    pace = command.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", type=int, default=30, help="seconds between micro-batches"
    )
    pace.add_argument(
        "--once", action="store_const", dest="interval", help="catch up, then stop"
    )


def _hours(command: ArgumentParser) -> None:
    command.add_argument(
        "--hour",
        help="in any offset, else UTC; default: all hours",
        **_TIMESTAMP_ARG_OPTIONS,
    )
    command.add_argument(
        "--until",
        help="last hour of a range that starts at --hour",
        **_TIMESTAMP_ARG_OPTIONS,
    )


def _cutoff(command: ArgumentParser) -> None:
    command.add_argument(
        "--cutoff",
        required=True,
        help="first instant kept raw",
        **_TIMESTAMP_ARG_OPTIONS,
    )


def _store(command: ArgumentParser) -> None:
    command.add_argument(
        "--historical",
        action="store_true",
        help="use the long-term store, not the raw archive",
    )


def _parameters(command: ArgumentParser) -> None:
    command.add_argument(
        "--set", dest="parameters", **_key_value_arg_options("a parameter of the job")
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="new Parquet table of the result; else print a preview",
    )
