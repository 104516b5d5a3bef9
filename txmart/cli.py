"""The command line: `txmart COMMAND --warehouse FOLDER ...`, one command for each job that a scheduler starts."""

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from txmart import commands
from txmart.ingest.records import CSV_FILES, FILE_KINDS
from txmart.plans import analyses
from txmart.rules import ALL_BUSINESS_UNITS
from txmart.session import start_session, utc_now
from txmart.warehouse import Warehouse
from txmart.warehouse.catalog import INPUTS


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_settings(parser: ArgumentParser, flag: str, meaning: str) -> None:
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _add_warehouse(parser: ArgumentParser) -> None:
    usual = os.environ.get("TXMART_WAREHOUSE")
    meaning = "the warehouse's root folder (default: $TXMART_WAREHOUSE)"
    parser.add_argument(
        "--warehouse", default=usual, required=not usual, metavar="FOLDER", help=meaning
    )


def _add_run_time(parser: ArgumentParser) -> None:
    meaning = "the run's time, in UTC unless it names a zone; give a retry the same one (default: now)"
    parser.add_argument(
        "--run-time", type=_utc_time, default=utc_now(), metavar="TIME", help=meaning
    )


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet to this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="else print this many (default: 60)",
    )


def _add_strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="end with status 1 if any row has not passed",
    )


def _add_since(parser: ArgumentParser) -> None:
    meaning = "the first day of the forecast's history (default: that of the first transaction)"
    parser.add_argument(
        "--since", type=date.fromisoformat, metavar="DATE", help=meaning
    )


def _add_folder(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="the incoming folder")


def _add_kinds(parser: ArgumentParser) -> None:
    default = [kind.name for kind in CSV_FILES]
    parser.add_argument(
        "--kinds",
        nargs="+",
        choices=FILE_KINDS,
        default=default,
        help="(default: the CSV files)",
    )


def _add_topic(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read the messages from these Kafka brokers"
    )
    source.add_argument(
        "--log-folder",
        metavar="FOLDER",
        help="read them from the Parquet files that appear here",
    )
    parser.add_argument(
        "--topic",
        default="transactions",
        help="the Kafka topic (default: transactions)",
    )
    _add_settings(
        parser,
        "--option",
        "an option of the source, such as maxOffsetsPerTrigger=1000000",
    )


def _add_pace(parser: ArgumentParser) -> None:
    meaning = (
        "keep running, with a micro-batch this often (default: stop when caught up)"
    )
    parser.add_argument("--every", type=_seconds, metavar="SECONDS", help=meaning)


def make_parser() -> ArgumentParser:
    """The parser of all commands. Each sets `action` to its function in `commands`."""
    parser = ArgumentParser(prog="txmart", description="A payments warehouse on Spark.")
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable, *shared: Callable, name: str = "", purpose: str = ""
    ) -> ArgumentParser:
        purpose = purpose or action.__doc__
        own = choices.add_parser(
            name or action.__name__, help=purpose, description=purpose
        )
        own.set_defaults(action=action, strict=False)
        _add_warehouse(own)
        _add_settings(own, "--conf", "a Spark setting")
        for add_arguments in shared:
            add_arguments(own)
        return own

    command(commands.init, _add_run_time)
    seed = command(commands.seed, _add_run_time)
    seed.add_argument("table", choices=INPUTS)
    seed.add_argument("path", nargs="?", help="where the rows are; not needed for JDBC")
    seed.add_argument(
        "--format",
        default="parquet",
        help="any format that Spark reads (default: parquet)",
    )
    _add_settings(
        seed, "--option", "an option of the reader, such as dbtable=transactions_sink"
    )

    command(commands.consume, _add_topic, _add_pace)
    monitor = command(commands.monitor, _add_topic, _add_pace)
    monitor.add_argument(
        "monitors", nargs="+", choices=commands.SINK_MONITORS | commands.TOPIC_MONITORS
    )
    command(commands.watch, _add_folder, _add_pace)

    command(commands.load, _add_folder, _add_kinds, _add_run_time, _add_output)
    ingest = command(
        commands.ingest, _add_folder, _add_kinds, _add_run_time, _add_output
    )
    ingest.add_argument(
        "--only-new",
        action="store_true",
        help="copy only the sink rows that weren't copied before",
    )

    build = command(commands.build, _add_run_time, _add_output, _add_strict)
    build.add_argument(
        "models",
        nargs="*",
        default=["core"],
        help="models, layers, core (the default) or all",
    )
    build.add_argument(
        "--without-inputs",
        action="store_true",
        help="use the models' stored inputs as they are",
    )
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild carried transactions and metrics",
    )
    build.add_argument(
        "--refresh-metrics",
        action="store_true",
        help="let late rows correct stored daily metrics",
    )
    command(commands.update, _add_run_time).add_argument(
        "what", choices=commands.INCREMENTAL_JOBS
    )
    command(
        commands.refresh,
        _add_folder,
        _add_topic,
        _add_run_time,
        _add_output,
        _add_strict,
    )
    command(commands.test, _add_run_time, _add_output, _add_strict)

    built = "read what the last build stored, not the raw tables (default: if there was one)"
    for name, purpose, listed, further in [
        ("report", "Answer a business question.", analyses.REPORTS, []),
        ("check", "Measure the quality of the data.", analyses.CHECKS, [_add_strict]),
        (
            "learn",
            "Run a learned job, which learns from before the run's time.",
            analyses.ML_ANALYSES,
            [_add_since],
        ),
    ]:
        analyse = command(
            commands.analyse,
            _add_run_time,
            _add_output,
            *further,
            name=name,
            purpose=purpose,
        )
        analyse.set_defaults(analyses=listed, since=None)
        analyse.add_argument(
            "name", choices=listed, metavar="NAME", help=", ".join(listed)
        )
        analyse.add_argument("--built", action=BooleanOptionalAction, help=built)

    command(commands.sql, _add_output).add_argument("statement")
    command(commands.publish)
    command(commands.units, _add_output).add_argument(
        "units", nargs="+", choices=ALL_BUSINESS_UNITS
    )
    compact = command(commands.compact, _add_output)
    compact.add_argument(
        "tables",
        nargs="*",
        choices=commands.COMPACTED_TABLES,
        metavar="TABLE",
        help="(default: all)",
    )
    return parser


def _output_result(rows: DataFrame, given: Namespace) -> DataFrame:
    if not given.output:
        rows.show(given.show, truncate=60)
        return rows
    rows.write.parquet(given.output)
    return rows.sparkSession.read.parquet(given.output)


def run(spark: SparkSession, given: Namespace) -> int:
    """Carry out a parsed command in a session and return the exit status."""
    rows = given.action(Warehouse(spark, given.warehouse), given)
    if rows is None:
        return 0
    rows = _output_result(rows, given)
    return int(
        given.strict
        and "passed" in rows.columns
        and not rows.where("NOT passed").isEmpty()
    )


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out a command in a session of its own."""
    given = make_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txmart").setLevel(logging.INFO)
    with start_session(f"txmart-{given.command}", dict(given.conf)) as spark:
        return run(spark, given)
