"""End-to-end tests for running jobs through the CLI."""

import pytest

from tests.comparing import assert_rows
from tests.making import invoice, write_landing_file
from tillflow import cli
from tillflow.plans import all_plans
from tillflow.storage.reading import read_table


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a CLI runner. Streaming commands get their own checkpoint and stop once caught up."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command: str, *args, streaming: bool = True) -> None:
        stream_args = (
            ("--checkpoint", tmp_path / command, "--mode", "batch") if streaming else ()
        )
        cli.main([command, *map(str, (*args, *stream_args))])

    return run_command


@pytest.fixture
def invoices(tmp_path):
    return write_landing_file(
        tmp_path / "in", invoice("A", 2), invoice("A", 2), invoice("B", 0)
    ).parent


@pytest.mark.parametrize("streaming", [False, True])
def test_word_count(run, spark, tmp_path, table, streaming):
    input_dir = write_landing_file(tmp_path / "in", "To be. Or not to be").parent
    run("word-count", input_dir, "--table", table, streaming=streaming)
    assert_rows(read_table(spark, table), ("to", 2), ("be", 2), ("or", 1), ("not", 1))


def test_loads_line_items_from_files(run, spark, invoices, table):
    run("invoice-lines", invoices, "--table", f"{table}_1", "--keep-empty")
    run("bronze", invoices, "--table", f"{table}_2")
    run("silver", "--bronze", f"{table}_2", "--table", f"{table}_3")
    run("medallion", invoices, "--bronze", f"{table}_4", "--table", f"{table}_5")
    assert [read_table(spark, f"{table}_{n}").count() for n in range(1, 6)] == [
        5,
        3,
        4,
        3,
        4,
    ]


def test_publishes_files_and_consumes_topic(
    run, spark, invoices, tmp_path, table, capsys
):
    log_args = ("--log", tmp_path / "log", "--topic", "sales")
    run(
        "publish",
        invoices,
        *log_args,
        "--where",
        "InvoiceNumber = 'A'",
        "--key",
        "InvoiceNumber",
    )
    run("topic-append", *log_args, "--table", f"{table}_appended")
    run("topic-upsert", *log_args, "--table", table, "--starting", "earliest")
    assert_rows(read_table(spark, f"{table}_appended").select("key"), ("A",), ("A",))
    assert_rows(read_table(spark, table).select("key", "topic"), ("A", "sales"))
    run("current-invoices", *log_args, "--table", f"{table}_current")
    assert_rows(
        read_table(spark, f"{table}_current")["InvoiceNumber", "deliveries"], ("A", 2)
    )
    run("topic-read", *log_args, streaming=False)
    assert capsys.readouterr().out.count("sales") == 2


def test_corrections_propagate_from_numbered_bronze_to_gold(
    run, spark, tmp_path, table
):
    bronze_table = f"{table}_bronze"
    for amounts in ((1.0, 2.0), (4.0, 3.0)):
        input_dir = write_landing_file(
            tmp_path / "in", *(invoice("A", TotalAmount=a) for a in amounts)
        ).parent
        run("bronze", input_dir, "--numbered", "--table", bronze_table)
        run("daily-taxes", "--bronze", bronze_table, "--table", table)
        assert_rows(
            read_table(spark, table)["invoices", "total_amount"], (1, amounts[-1])
        )
    bronze_df = read_table(spark, bronze_table)["row_id", "TotalAmount"]
    assert_rows(bronze_df, (1, 1.0), (2, 2.0), (3, 4.0), (4, 3.0))


def test_query_resolves_tables_without_catalog(run, spark, invoices, tmp_path, table):
    spark.sql(f"CREATE DATABASE {table} LOCATION '{tmp_path}/tables'")
    log_args = ("--log", tmp_path / "log")
    run("invoice-lines", invoices, "--table", f"{table}.lines")
    run("publish", invoices, *log_args)
    run("fan-in", invoices, *log_args, "--table", f"{table}.invoices")
    for name in ("lines", "invoices"):
        spark.sql(f"DROP TABLE {table}.{name}")
    sql = """
        SELECT InvoiceNumber, in_files, in_topic FROM invoices ANTI JOIN lines USING (InvoiceNumber)
    """
    path_args = "--location", tmp_path / "tables", "--output", tmp_path / "answer"
    run("query", sql, *path_args, streaming=False)
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), ("B", True, True))


def test_topic_sql_executes_statement(run, spark, invoices, tmp_path, table):
    spark.sql(f"CREATE TABLE {table} (key string, messages bigint)")
    run("publish", invoices, "--log", tmp_path / "log")
    statement = f"INSERT INTO {table} SELECT key, count(*) FROM sent GROUP BY key"
    run("topic-sql", statement, "--view", "sent", "--log", tmp_path / "log")
    assert_rows(read_table(spark, table), ("S1", 3))


def test_broker_check_reports_recording_intact(run, recording, tmp_path, capsys):
    run("broker-check", recording, "--log", tmp_path / "log", streaming=False)
    assert "intact" in capsys.readouterr().out
    assert (tmp_path / "log" / "invoices_test").is_dir()


def test_replay_writes_parquet_output(run, spark, recording, tmp_path):
    run(
        "replay",
        "invoice_file_audit",
        recording,
        "--output",
        tmp_path / "out",
        streaming=False,
    )
    assert "malformed_lines" in spark.read.parquet(str(tmp_path / "out")).columns


def test_lists_all_plans_with_descriptions(run, capsys):
    run("plans", streaming=False)
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_plans().keys()
    assert all(description.endswith(".") for description in descriptions.values())
