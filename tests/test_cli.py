"""End-to-end tests for the command-line interface."""

import json

import pytest

from freshjoin import JoinView
from freshjoin.cli import main
from freshjoin.queries.__main__ import main as run_ready_made
from tests.helpers import FEED_DDL, assert_rows_equal, change, write_parquet_file

ORDERS = "id bigint, total int"
STATES = "id bigint, state string"
RAW_ORDERS_SCHEMA = "seq bigint, delivery int, id bigint, total string"


@pytest.fixture
def run(root, capsys):
    def run_command(name, *options, status=0):
        assert main([name, "--root", root.path, *map(str, options)]) == status
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


@pytest.fixture
def load_options(root, namespace):
    orders = write_parquet_file(root / "in", ORDERS, [(1, 10), (2, 20), (3, 30)])
    states = write_parquet_file(
        root / "in", STATES, [(1, "open"), (2, "held"), (4, "open")]
    )
    return [
        "--namespace",
        namespace,
        "--load",
        f"orders={orders}",
        "--load",
        f"states={states}",
    ]


def test_view_lifecycle(root, run, load_options):
    run("bootstrap", *load_options)
    raw_path = write_parquet_file(
        root / "in", RAW_ORDERS_SCHEMA, [(1, 2, 2, "21"), (2, 2, 4, "40")]
    )
    run("increment", "--side", "orders", "--rows", raw_path, "--delivery", 2)
    assert "|4|40|open|NULL|insert|" in run("preview", "--side", "orders", "--bound", 3)
    run("refresh", "--side", "orders", "--starting-version", 2, "--join-col", "id")
    assert "|2|21|held|\n|4|40|open|" in run("tail", "--bound", 2)

    run(
        "reload",
        "--side",
        "states",
        "--rows",
        write_parquet_file(root / "in", STATES, [(1, "done")]),
    )
    assert "|remove|1|" in run("restore", "--side", "orders", "--version", 1)
    run("update")
    assert "files_after" in run("recluster", "--table", "orders")
    assert "|restore|3|" in run("history", "--side", "orders")
    assert "stale" not in run("repair")
    assert_rows_equal(JoinView.open(root).read(), [(1, 10, "done")])
    assert "unknownside" in run("refresh", "--side", "nobody", status=1)


def test_view_from_spec_file_applies_upstream_changes(
    root, tmp_path, run, load_options
):
    sides = [{"name": "orders"}, {"name": "states", "where": "state = 'open'"}]
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps({"sides": sides}))
    feed_path = write_parquet_file(
        root / "feed",
        f"{STATES}, {FEED_DDL}",
        [change((2, "open"), "update_postimage", 2)],
    )
    run(
        "bootstrap",
        *load_options,
        "--spec",
        spec_path,
        "--upstream",
        f"states={feed_path}",
    )
    for table in ("states", "joined"):
        run("cluster", "--table", table, "--ranges", 2)
    run("catch-up", "--side", "states", "--max-changes", 10)
    assert_rows_equal(JoinView.open(root).read(), [(1, 10, "open"), (2, 20, "open")])


def test_upsert_feed_preview_and_full_result_export(root, run, load_options):
    run("bootstrap", *load_options, "--label", "total")
    feed_path = run("publish-changes").strip()
    run("add-columns", "--side", "states", "--columns", "note string")
    batch_path = write_parquet_file(root / "in", ORDERS, [(n, 0) for n in range(4, 99)])
    run("upsert", "--side", "orders", "--rows", batch_path)
    assert "|98|0|insert|2|" in run("preview-feed", "--side", "orders", "--bound", 98)
    assert run("tail", "--table", "orders", "--bound", 0, "--out", root / "tail") == ""
    assert (root / "tail").read().count() == 98
    assert "holdsdata" in run(
        "history", "--side", "orders", "--out", root / "tail", status=1
    )

    run(
        "increment",
        "--side",
        "orders",
        "--rows",
        write_parquet_file(root / "in", RAW_ORDERS_SCHEMA, [(1, 7, 1, "-5")]),
    )
    assert "|invalid|bad_total|" in run("receipts", "--side", "orders")
    run("refresh", "--side", "orders")
    assert_rows_equal(
        root.spark.read.parquet(feed_path).select("id", "note"), [(4, None)]
    )


def test_maintain_and_resume(root, run, load_options):
    write_parquet_file(root / "raw", RAW_ORDERS_SCHEMA, [(1, 2, 4, "40")])
    run("maintain", *load_options, "--deliveries", f"orders={root / 'raw'}")
    write_parquet_file(root / "raw", RAW_ORDERS_SCHEMA, [(2, 3, 4, "41")])
    assert "|3|1|1|0|4|1|0|3|" in run("resume")


def test_load_test_reports_each_task(run, namespace):
    options = ["--size", 20, "--ratio", 10, "--step", "1,2,-1"]
    assert "|refreshfromtable1|" in run("load-test", "--namespace", namespace, *options)


def test_builtin_query_writes_full_result(root, sample_dir):
    run_ready_made(["refresh_backlog", sample_dir, "--out", root.path])
    assert_rows_equal(root.read().select("side"), [(1,), (2,), (3,), (4,)])
