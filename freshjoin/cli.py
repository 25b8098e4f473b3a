"""Command-line interface. Each command runs one job; the storage root is the only shared state."""

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshjoin.errors import FreshJoinError
from freshjoin.operators.changes import BY_VERSION
from freshjoin.operators.ordering import filter_by_min_key
from freshjoin.plans import backlog, chain, costs, daily, jobs, maintenance
from freshjoin.plans.load_test import DEFAULT_STEPS, Step, run_load_test
from freshjoin.plans.restore import restore_source
from freshjoin.plans.source import Source
from freshjoin.plans.spec import VIEW_NAME, JoinSpec
from freshjoin.plans.view import JoinView
from freshjoin.session import build_session
from freshjoin.sources.catalog import write_to_new_folder
from freshjoin.sources.folder import Folder
from freshjoin.sources.report import create_report_df
from freshjoin.sources.synthetic import DEFAULT_RATIO, DEFAULT_SIZE
from freshjoin.sources.table import KeyedTable
from freshjoin.streaming import drain

Arguments = argparse.Namespace


def bootstrap(root: Folder, args: Arguments) -> None:
    """Load the sources, materialize their join and enable change capture."""
    loads = _read_full_loads(root, args)
    spec = (
        JoinSpec.from_dict(args.spec)
        if args.spec
        else JoinSpec.inner(list(loads), args.key)
    )
    upstreams = _resolve_folders(root, args.upstream)
    layout = {"ranges": args.ranges, "presorted": args.presorted}
    JoinView.create(
        root, args.namespace, spec, loads, upstreams, labels=args.label, **layout
    )


def upsert(root: Folder, args: Arguments) -> None:
    """Upsert a batch into a source (all or nothing) and publish its changes."""
    Source.open(root / args.side).upsert(Folder(root.spark, args.rows).read())


def increment(root: Folder, args: Arguments) -> None:
    """Upsert raw deliveries into a source and publish their changes."""
    raw_df = Folder(root.spark, args.rows).read()
    jobs.increment(root.spark, root, args.side, raw_df, args.delivery, args.join_col)


def refresh(root: Folder, args: Arguments) -> None:
    """Apply one side's pending changes to the view."""
    version = args.starting_version
    jobs.refresh(root.spark, root, args.side, version, args.join_col, args.keep_deleted)


def maintain(root: Folder, args: Arguments) -> DataFrame:
    """Run the full load, then upsert each delivery and refresh the view."""
    loads = _read_full_loads(root, args)
    deliveries = _resolve_folders(root, args.deliveries)
    pipeline = chain.maintain(
        root, args.namespace, loads, deliveries, args.key, args.label
    )
    return pipeline.log().orderBy("delivery", "side")


def resume(root: Folder, _: Arguments) -> DataFrame:
    """Resume a stopped 'maintain' run and process new deliveries."""
    return chain.Chain.open(root).run().log().orderBy("delivery", "side")


def catch_up(root: Folder, args: Arguments) -> DataFrame:
    """Process a side's backlog in bounded batches without splitting a version."""
    view = JoinView.open(root)
    return backlog.catch_up(view, args.side, max_changes=args.max_changes).orderBy(
        "round_no"
    )


def refresh_days(root: Folder, args: Arguments) -> DataFrame:
    """Refresh from the exported feeds for one UTC day, or for each pending day in order."""
    return daily.refresh_by_day(JoinView.open(root), args.day)


def publish_changes(root: Folder, _: Arguments) -> None:
    """Enable change capture on the view and print the feed location for downstream views."""
    view = JoinView.open(root)
    view.enable_capture()
    print(view.feed.location.qualified)


def add_columns(root: Folder, args: Arguments) -> None:
    """Add columns to a source and to the view, without rewriting either."""
    JoinView.open(root).add_columns(args.side, StructType.fromDDL(args.columns))


def update(root: Folder, _: Arguments) -> DataFrame:
    """Refresh from all sides or rebuild, whichever is expected to be cheaper."""
    return costs.refresh_or_rebuild(JoinView.open(root))


def repair(root: Folder, _: Arguments) -> DataFrame:
    """Reconcile the view against a full recompute and merge the differences."""
    return JoinView.open(root).repair().groupBy("problem").count()


def reload(root: Folder, args: Arguments) -> None:
    """Apply a newer full extract to a source as a single change feed version."""
    Source.open(root / args.side).reload(Folder(root.spark, args.rows).read())


def restore(root: Folder, args: Arguments) -> DataFrame:
    """Roll back a source to the given version."""
    return (
        restore_source(Source.open(root / args.side), args.version)
        .groupBy("action")
        .count()
    )


def cluster(root: Folder, args: Arguments) -> None:
    """Rewrite an entire table with a layout based on its current key distribution."""
    folder = root / args.table
    (KeyedTable(folder) if args.table == VIEW_NAME else Source.open(folder)).cluster(
        args.ranges
    )


def recluster(root: Folder, args: Arguments) -> DataFrame:
    """Rewrite a table's key ranges where the file layout has degraded."""
    if args.table == VIEW_NAME:
        return maintenance.recluster_ranges(KeyedTable(root / VIEW_NAME))
    return maintenance.recluster_source(Source.open(root / args.table))


def history(root: Folder, args: Arguments) -> DataFrame:
    """Show a source's operation history, newest first."""
    return Source.open(root / args.side).history.read().orderBy("step", ascending=False)


def receipts(root: Folder, args: Arguments) -> DataFrame:
    """Show the ingestion outcome of each raw row submitted to a source."""
    return Source.open(root / args.side).receipts().drop("before", "after")


def tail(root: Folder, args: Arguments) -> DataFrame:
    """Show a table's rows starting at the given key."""
    return KeyedTable(root / args.table).query_tail(args.bound)


def preview(root: Folder, args: Arguments) -> DataFrame:
    """Dry-run a refresh and show the rows it would write, starting at the given key."""
    view = JoinView.open(root)
    pending_df = view.preview(
        args.side, args.bound, args.starting_version, args.keep_deleted
    )
    return pending_df.orderBy(view.spec.view_key)


def preview_feed(root: Folder, args: Arguments) -> DataFrame:
    """Show a source's change records starting at the given key, without consuming them."""
    source = Source.open(root / args.side)
    key = source.table.layout.column
    stream = source.feed.stream(args.starting_version)
    return drain.preview(filter_by_min_key(stream, key, args.bound)).orderBy(
        key, *BY_VERSION
    )


def load_test(root: Folder, args: Arguments) -> DataFrame:
    """Run the full pipeline on synthetic data and time each task."""
    steps = args.step or DEFAULT_STEPS
    result = run_load_test(root, args.namespace, args.size, args.ratio, steps, args.key)
    tasks = [task._asdict() for task in result.tasks]
    return create_report_df(
        root.spark, tasks, "name string, seconds decimal(9, 2), bytes_written long"
    )


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return name, value


def step(text: str) -> Step:
    """Parse ``SIDE,BATCH,OFFSET``."""
    return Step(*map(int, text.split(",")))


def json_file(path: str) -> object:
    """Parse a local JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


PER_SIDE_OPTION = {"type": assignment, "action": "append", "metavar": "SIDE=PATH"}
OPTIONS = {
    "root": {"required": True, "help": "storage root of the view"},
    "show": {
        "type": int,
        "default": 50,
        "help": "result rows to print (default: %(default)s)",
    },
    "out": {
        "help": "new folder for the whole result as Parquet, instead of printing its start"
    },
    "conf": {
        **PER_SIDE_OPTION,
        "metavar": "NAME=VALUE",
        "default": [],
        "help": "a Spark setting",
    },
    "namespace": {"required": True, "help": "catalog namespace of the tables"},
    "load": {
        **PER_SIDE_OPTION,
        "required": True,
        "help": "a side's full extract, in column order",
    },
    "upstream": {
        **PER_SIDE_OPTION,
        "default": [],
        "help": "the exported feed that a side follows",
    },
    "deliveries": {
        **PER_SIDE_OPTION,
        "required": True,
        "help": "where a side's raw rows arrive",
    },
    "key": {"default": "id", "help": "the join column (default: %(default)s)"},
    "label": {
        "action": "append",
        "default": [],
        "help": "an integer column sent as plain digits",
    },
    "spec": {
        "type": json_file,
        "help": "JSON file with a JoinSpec, if not an inner join",
    },
    "ranges": {"type": int, "help": "key ranges per table (default: by row count)"},
    "presorted": {
        "action": "store_true",
        "help": "the extracts are in key order already",
    },
    "side": {"required": True, "help": "name of the source"},
    "table": {
        "default": VIEW_NAME,
        "help": "a source or the view (default: %(default)s)",
    },
    "rows": {"required": True, "help": "Parquet file or folder to read"},
    "delivery": {"type": int, "help": "the one delivery to apply (default: all)"},
    "join-col": {"help": "fail unless the tables are joined on this column"},
    "starting-version": {
        "type": int,
        "help": "first feed version to read (default: all)",
    },
    "keep-deleted": {"action": "store_true", "help": "never remove rows from the view"},
    "max-changes": {
        "type": int,
        "required": True,
        "help": "feed rows to merge at a time",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "a UTC date (default: every pending one)",
    },
    "columns": {
        "required": True,
        "help": "the new columns, such as 'due timestamp, n int'",
    },
    "version": {"type": int, "required": True, "help": "the last version to keep"},
    "bound": {"required": True, "help": "the least key to show"},
    "size": {
        "type": int,
        "default": DEFAULT_SIZE,
        "help": "rows per side (default: %(default)s)",
    },
    "ratio": {
        "type": int,
        "default": DEFAULT_RATIO,
        "help": "a batch has 2 * size / ratio rows",
    },
    "step": {"type": step, "action": "append", "metavar": "SIDE,BATCH,OFFSET"},
}
COMMANDS = {
    bootstrap: (
        "namespace",
        "load",
        "upstream",
        "key",
        "spec",
        "ranges",
        "presorted",
        "label",
    ),
    upsert: ("side", "rows"),
    increment: ("side", "rows", "delivery", "join-col"),
    refresh: ("side", "starting-version", "join-col", "keep-deleted"),
    maintain: ("namespace", "load", "deliveries", "key", "label"),
    resume: (),
    catch_up: ("side", "max-changes"),
    refresh_days: ("day",),
    publish_changes: (),
    add_columns: ("side", "columns"),
    update: (),
    repair: (),
    reload: ("side", "rows"),
    restore: ("side", "version"),
    cluster: ("table", "ranges"),
    recluster: ("table",),
    history: ("side",),
    receipts: ("side",),
    tail: ("table", "bound"),
    preview: ("side", "bound", "starting-version", "keep-deleted"),
    preview_feed: ("side", "bound", "starting-version"),
    load_test: ("namespace", "size", "ratio", "step", "key"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="freshjoin", description="Keep a stored join current."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("root", *options, "show", "out", "conf"):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``FreshJoinError``."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    try:
        result = args.run(Folder(spark, args.root), args)
        if result is not None and args.out:
            write_to_new_folder(result, Folder(spark, args.out))
        elif result is not None:
            result.show(args.show, truncate=False)
    except FreshJoinError as error:
        print(f"freshjoin: {error}", file=sys.stderr)
        return 1
    return 0


def _resolve_folders(
    root: Folder, paths: Sequence[tuple[str, str]]
) -> dict[str, Folder]:
    return {side: Folder(root.spark, path) for side, path in paths}


def _read_full_loads(root: Folder, args: Arguments) -> dict[str, DataFrame]:
    return {
        side: folder.read()
        for side, folder in _resolve_folders(root, args.load).items()
    }
