"""Run the streaming jobs, or replay recorded feeds through any job."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.jobs import (
    activity,
    corrections,
    gold,
    invoice_files,
    routing,
    topic_ingest,
    word_count,
)
from tillflow.jobs.fan_in import start_fan_in
from tillflow.jobs.message_table import MergeIntoTable, MessageTable
from tillflow.jobs.publishing import start_file_publisher
from tillflow.plans import all_plans
from tillflow.plans.publishing import secured_broker_exchange
from tillflow.schemas import NUMBERED_INVOICE
from tillflow.session import build_session
from tillflow.sources.broker import INVOICE_TOPIC, Broker
from tillflow.sources.files import CLEANUP_MODES, Landing
from tillflow.sources.kafka import KafkaBroker
from tillflow.sources.message_log import MessageLog
from tillflow.storage.catalog import uses_delta
from tillflow.storage.reading import query_stored_tables
from tillflow.streaming.trigger import (
    EVERY_10_SECONDS,
    EVERY_20_SECONDS,
    MODES,
    AS_SOON_AS_POSSIBLE,
    Trigger,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Sequence[StreamingQuery]]

# Jobs that maintain a single table, from a topic or from a bronze table with row IDs.
TOPIC_JOBS = {
    "current-invoices": corrections.start_current_invoices,
    "version-history": corrections.start_version_history,
    "drop-resends": routing.start_resend_filter,
    "store-windows": gold.start_store_windows,
    "payment-windows": gold.start_payment_windows,
    "store-activity": activity.start_store_activity,
}
BRONZE_JOBS = {
    "daily-taxes": gold.start_daily_store_taxes,
    "closed-hours": gold.start_closed_hours,
    "top-items": gold.start_top_items,
    "till-sessions": activity.start_till_sessions,
    "card-hops": activity.start_card_hop_alerts,
}


def _run_word_count(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Count the words of a folder of text files: once, or as a stream with --checkpoint."""
    if args.checkpoint is None:
        word_count.run_word_count(spark, _build_landing(args), args.table)
        return []
    return [
        word_count.start_word_count(
            spark, _build_landing(args), table=args.table, **_run(args)
        )
    ]


def _run_invoice_lines(
    spark: SparkSession, args: Arguments
) -> Sequence[StreamingQuery]:
    """Flatten landed invoice files into a line item table."""
    options = {"table": args.table, "keep_empty": args.keep_empty, **_run(args)}
    return [invoice_files.start_invoice_lines(spark, _build_landing(args), **options)]


def _bronze(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Append landed invoice files to the bronze table without flattening them."""
    if args.numbered:
        _build_landing(args).keep_apart(spark, args.checkpoint)
        lines = _build_landing(args).lines(spark, streaming=True)
        return [
            invoice_files.start_bronze_with_row_ids(
                lines, table=args.table, **_run(args)
            )
        ]
    return [
        invoice_files.start_bronze(
            spark, _build_landing(args), table=args.table, **_run(args)
        )
    ]


def _silver(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Stream from the bronze table and append its line items to the silver table."""
    return [
        invoice_files.start_silver(
            spark, bronze=args.bronze, table=args.table, **_run(args)
        )
    ]


def _run_medallion(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Run the bronze and silver jobs concurrently."""
    job_args = (
        args.checkpoint,
        args.bronze,
        args.table,
        Trigger(args.mode, args.interval),
    )
    return invoice_files.start_medallion(spark, _build_landing(args), *job_args)


def _run_publish(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Publish invoices from landed files to a topic as keyed JSON messages."""
    options = {
        "condition": args.where,
        "key": args.key,
        "topic": args.topic,
        **_run(args),
    }
    return [
        start_file_publisher(
            spark, _build_landing(args), _build_broker(spark, args), **options
        )
    ]


def _run_topic_read(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Show the messages in a topic."""
    messages = _build_broker(spark, args).read(args.topic)
    messages.selectExpr("string(key)", "string(value)", "* EXCEPT (key, value)").show(
        args.rows
    )
    return []


def _run_topic_append(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Decode a topic's messages and append them to a bronze message table."""
    broker = _build_broker(spark, args)
    return [
        topic_ingest.start_topic_append(
            broker, table=args.table, **_get_consumer_options(args)
        )
    ]


def _run_topic_upsert(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Upsert a topic's messages into a bronze message table, so that duplicates add no rows."""
    target = (
        MergeIntoTable(args.table)
        if uses_delta(spark)
        else MessageTable(spark, args.table)
    )
    broker = _build_broker(spark, args)
    return [
        topic_ingest.start_topic_upsert(
            broker, target=target, **_get_consumer_options(args)
        )
    ]


def _run_topic_sql(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Run a SQL statement on each micro-batch of a topic, exposed as a view of decoded messages."""
    messages = _messages(spark, args)
    return [
        topic_ingest.start_topic_sql(
            messages, args.statement, view=args.view, **_run(args)
        )
    ]


def _run_fan_in(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Combine invoices from landed files and a topic into one deduplicated table."""
    _build_landing(args).keep_apart(spark, args.checkpoint)
    lines = _build_landing(args).lines(spark, streaming=True)
    return [start_fan_in(_messages(spark, args), lines, args.table, **_run(args))]


def _run_topic_job(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    return [TOPIC_JOBS[args.command](_messages(spark, args), args.table, **_run(args))]


def _run_bronze_job(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    invoices = invoice_files.read_bronze_stream(
        spark, args.checkpoint, args.bronze, NUMBERED_INVOICE
    )
    return [BRONZE_JOBS[args.command](invoices, args.table, **_run(args))]


def _run_query(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Run a SQL query on the tables written by earlier commands, discovered by directory."""
    location = args.location or spark.conf.get("spark.sql.warehouse.dir")
    return _output_result(query_stored_tables(spark, location, args.sql), args)


def _run_broker_check(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Round-trip recorded invoice files through a test topic and count the intact messages."""
    secured_broker_exchange(
        spark, args.data_dir, _build_broker(spark, args), args.topic
    ).show(args.rows)
    return []


def _run_replay(spark: SparkSession, args: Arguments) -> Sequence[StreamingQuery]:
    """Run one of the plans over a recording, and show or save its result."""
    return _output_result(all_plans()[args.plan](spark, args.data_dir), args)


def _output_result(result: DataFrame, args: Arguments) -> Sequence[StreamingQuery]:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)
    return []


def _build_landing(args: Arguments) -> Landing:
    return Landing(args.landing, args.clean_up, args.archive, args.max_files)


def _run(args: Arguments) -> dict:
    return {"checkpoint": args.checkpoint, "trigger": Trigger(args.mode, args.interval)}


def _get_consumer_options(args: Arguments) -> dict:
    limit = args.max_messages or None
    return {
        "topic": args.topic,
        "starting": args.starting,
        "max_messages": limit,
        **_run(args),
    }


def _messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return _build_broker(spark, args).stream(
        args.topic.split(","), args.checkpoint, args.starting
    )


def _build_broker(spark: SparkSession, args: Arguments) -> Broker:
    options = json.loads(args.broker_options.read_text()) if args.broker_options else {}
    if args.kafka:
        return KafkaBroker(spark, args.kafka, options)
    return MessageLog(spark, args.log, options=options)


def _add_landing_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder in which files land")
    parser.add_argument(
        "--clean-up", choices=CLEANUP_MODES, default="off", help="for consumed files"
    )
    parser.add_argument("--archive", help="where --clean-up archive moves them")
    parser.add_argument(
        "--max-files", type=int, help="the most files in one micro-batch"
    )


def _add_run_args(
    parser: argparse.ArgumentParser, default_trigger: Trigger, required: bool = True
) -> None:
    parser.add_argument(
        "--checkpoint", required=required, help="where progress is kept"
    )
    parser.add_argument(
        "--mode",
        choices=MODES,
        default="stream",
        help="run until stopped, or end when caught up",
    )
    parser.add_argument(
        "--interval",
        default=default_trigger.interval,
        help="how often to look for input",
    )


def _add_broker_args(
    parser: argparse.ArgumentParser, topic: str = INVOICE_TOPIC
) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="the address of a Kafka cluster"
    )
    group.add_argument(
        "--log", metavar="FOLDER", help="a message log, where there is no broker"
    )
    parser.add_argument(
        "--broker-options",
        type=Path,
        help="a JSON file of connection and security options",
    )
    parser.add_argument("--topic", default=topic, help="by default %(default)s")


def _add_consumer_args(
    parser: argparse.ArgumentParser, starting: str = "earliest"
) -> None:
    _add_broker_args(parser)
    _add_run_args(parser, EVERY_10_SECONDS)
    parser.add_argument("--starting", default=starting, help="earliest or latest")


def _add_command(
    subparsers,
    name: str,
    run: Command,
    table: str | None = None,
    job: Callable | None = None,
) -> argparse.ArgumentParser:
    """Add a subcommand whose help text is the docstring of ``job`` if given, otherwise ``run``."""
    help_text = inspect.getdoc(job or run).replace("``", "")
    parser = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    parser.set_defaults(run=run)
    if table:
        parser.add_argument("--table", default=table, help="by default %(default)s")
    return parser


def _add_file_commands(subparsers) -> None:
    words = _add_command(
        subparsers, "word-count", _run_word_count, word_count.WORD_COUNT_TABLE
    )
    _add_landing_args(words)
    _add_run_args(words, AS_SOON_AS_POSSIBLE, required=False)

    lines = _add_command(
        subparsers, "invoice-lines", _run_invoice_lines, invoice_files.LINE_ITEM_TABLE
    )
    lines.add_argument(
        "--keep-empty", action="store_true", help="keep invoices without items"
    )
    bronze = _add_command(subparsers, "bronze", _bronze, invoice_files.BRONZE_TABLE)
    bronze.add_argument(
        "--numbered", action="store_true", help="add row_id and ingested_at"
    )
    medallion = _add_command(
        subparsers, "medallion", _run_medallion, invoice_files.SILVER_TABLE
    )
    medallion.add_argument("--bronze", default=invoice_files.BRONZE_TABLE)
    for parser in (lines, bronze, medallion):
        _add_landing_args(parser)
        _add_run_args(parser, EVERY_20_SECONDS)


def _add_bronze_commands(subparsers) -> None:
    parsers = [_add_command(subparsers, "silver", _silver, invoice_files.SILVER_TABLE)]
    for name, job in BRONZE_JOBS.items():
        parsers.append(
            _add_command(subparsers, name, _run_bronze_job, name.replace("-", "_"), job)
        )
    for parser in parsers:
        parser.add_argument("--bronze", default=invoice_files.BRONZE_TABLE)
        _add_run_args(parser, EVERY_20_SECONDS)


def _add_topic_commands(subparsers) -> None:
    publish = _add_command(subparsers, "publish", _run_publish)
    _add_landing_args(publish)
    _add_broker_args(publish)
    _add_run_args(publish, AS_SOON_AS_POSSIBLE)
    publish.add_argument("--where", help="a SQL condition on the invoices")
    publish.add_argument(
        "--key", default="StoreID", help="the column that keys the messages"
    )

    read = _add_command(subparsers, "topic-read", _run_topic_read)
    _add_broker_args(read)
    read.add_argument("--rows", type=int, default=20, help="how many rows to show")

    table = topic_ingest.MESSAGE_TABLE
    max_messages = topic_ingest.MAX_MESSAGES
    append = _add_command(subparsers, "topic-append", _run_topic_append, table)
    upsert = _add_command(subparsers, "topic-upsert", _run_topic_upsert, table)
    for parser, starting in ((append, "earliest"), (upsert, "latest")):
        _add_consumer_args(parser, starting)
        parser.add_argument(
            "--max-messages", type=int, default=max_messages, help="0 for no cap"
        )
    for name, job in TOPIC_JOBS.items():
        _add_consumer_args(
            _add_command(subparsers, name, _run_topic_job, name.replace("-", "_"), job)
        )

    sql = _add_command(subparsers, "topic-sql", _run_topic_sql)
    sql.add_argument("statement", help="it should be safe to repeat")
    sql.add_argument(
        "--view", default=topic_ingest.BATCH_VIEW, help="by default %(default)s"
    )
    _add_consumer_args(sql)

    fan_in = _add_command(subparsers, "fan-in", _run_fan_in, "all_invoices")
    _add_landing_args(fan_in)
    _add_consumer_args(fan_in)


def _add_query_command(subparsers) -> None:
    query = _add_command(subparsers, "query", _run_query)
    query.add_argument("sql", help="a query, or SHOW TABLES")
    query.add_argument(
        "--location", help="the folder of the tables; by default the warehouse"
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_recording_commands(subparsers) -> None:
    subparsers.add_parser("plans", help="List the plans that replay can run.")
    replay = _add_command(subparsers, "replay", _run_replay)
    replay.add_argument("plan", choices=sorted(all_plans()), metavar="plan")
    replay.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    broker_check = _add_command(subparsers, "broker-check", _run_broker_check)
    _add_broker_args(broker_check, topic="invoices_test")
    for parser in (replay, broker_check):
        parser.add_argument("data_dir", help="the folder of the recording")
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    parser.add_argument("--master", help="by default the one that spark-submit has set")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    _add_file_commands(subparsers)
    _add_bronze_commands(subparsers)
    _add_topic_commands(subparsers)
    _add_query_command(subparsers)
    _add_recording_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in sorted(all_plans().items()):
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    queries = args.run(
        build_session(f"tillflow {args.command}", args.master, spark_conf), args
    )
    try:
        # Poll every query so that a failure in any of them terminates the program.
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
