"""End-to-end pipeline: a full load, then an upsert and a refresh per delivery and side."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from freshjoin.concurrency import run_concurrently
from freshjoin.errors import NotLoadedError
from freshjoin.operators.deliveries import delivery_fingerprints
from freshjoin.plans.spec import JoinSpec
from freshjoin.plans.view import JoinView
from freshjoin.sources.folder import Folder
from freshjoin.sources.journal import Entry, Journal

LOG_COLUMNS = (
    "delivery int, side int, source_updated bigint, source_inserted bigint, source_rows bigint, "
    "view_updated bigint, view_inserted bigint, view_rows bigint"
)


class ChainStep(NamedTuple):
    """A source upsert followed by a view refresh. ``side`` is 1-based."""

    delivery: int
    side: int


class Chain:
    """A pipeline that incrementally maintains an inner join from one raw delivery folder per side.

    All state is persisted under the view's root, so a pipeline interrupted at any point can be
    resumed by reopening and rerunning it. A rerun also picks up new deliveries and late-arriving
    files for completed ones.
    """

    def __init__(self, view: JoinView):
        self.view = view
        self._plan = Journal(view.table.load_folder / "chain/plan")
        self._log = Journal(view.table.load_folder / "chain/log")

    @classmethod
    def start(
        cls,
        root: Folder,
        namespace: str,
        loads: Mapping[str, DataFrame],
        deliveries: Mapping[str, Folder],
        join_col: str = "id",
        labels: Collection[str] = (),
    ) -> Chain:
        """Run the full load and record the delivery folder of each side that receives changes."""
        spec = JoinSpec.inner(list(loads), join_col)
        paths = {
            spec.side(side).name: folder.qualified
            for side, folder in deliveries.items()
        }
        chain = cls(JoinView.create(root, namespace, spec, loads, labels=labels))
        chain._plan.append({"deliveries": paths})
        return chain

    @classmethod
    def open(cls, root: Folder) -> Chain:
        """Reopen an existing pipeline from its persisted state."""
        chain = cls(JoinView.open(root))
        if not chain._plan.count():
            raise NotLoadedError(f"no chain has been started in {root}")
        return chain

    def run(self, until_refresh: tuple[int, str] | None = None) -> Chain:
        """Run all pending steps in ascending order of delivery, then side.

        ``until_refresh`` is a ``(delivery, side)`` at which to stop, between its upsert and refresh.
        """
        spark = self.view.spark
        paths = self._plan.last()["deliveries"]
        raw_dfs = {side: Folder(spark, path).read() for side, path in paths.items()}
        side_fingerprints = run_concurrently(
            spark, [partial(delivery_fingerprints, df) for df in raw_dfs.values()]
        )
        fingerprints = {
            self._step(delivery, side): fingerprint
            for side, deliveries in zip(raw_dfs, side_fingerprints)
            for delivery, fingerprint in deliveries.items()
        }
        oldest_first = reversed(list(self._log.newest_first()))
        logged_fingerprints = {
            ChainStep(entry["delivery"], entry["side"]): entry["offered"]
            for entry in oldest_first
        }
        pending_steps = sorted(
            step
            for step in fingerprints
            if fingerprints[step] != logged_fingerprints.get(step)
        )
        stop_step = until_refresh and self._step(*until_refresh)
        view_rows = self.view.read().count()

        for step in (
            step for step in pending_steps if not stop_step or step <= stop_step
        ):
            side = self.view.spec.names[step.side - 1]
            if step == stop_step:
                self.view.source(side).apply_deliveries(raw_dfs[side], [step.delivery])
            else:
                entry = self._run_step(step, side, raw_dfs[side], view_rows)
                view_rows = self._log.append(entry | {"offered": fingerprints[step]})[
                    "view_rows"
                ]
        return self

    def log(self) -> DataFrame:
        """Return one row of source and view metrics per completed step.

        A step is logged again whenever its delivery gains rows. Source update and insert counts
        are cumulative for the delivery, while the view's cover only the last attempt.
        """
        return self._log.read(LOG_COLUMNS)

    def _step(self, delivery: int, side: str) -> ChainStep:
        return ChainStep(delivery, self.view.spec.names.index(side) + 1)

    def _run_step(
        self, step: ChainStep, side: str, raw_df: DataFrame, view_rows: int
    ) -> Entry:
        """Upsert into the source, refresh the view and return the step's log entry."""
        source = self.view.source(side)
        published = source.publish_deliveries(raw_df, [step.delivery])
        # The source and the view both read from the feed, so they can be updated concurrently.
        _, merges = run_concurrently(
            self.view.spark,
            [partial(source.merge, published), partial(self.view.refresh, side)],
        )
        upserts = source.history.raw_upserts(since_delivery=step.delivery)
        delivery_upserts = [
            upsert for upsert in upserts if upsert["delivery"] == step.delivery
        ]
        num_updated = sum(merge.rows_removed for merge in merges)
        num_inserted = sum(merge.rows_written for merge in merges) - num_updated
        return {
            **step._asdict(),
            "source_updated": sum(upsert["updated"] for upsert in delivery_upserts),
            "source_inserted": sum(upsert["inserted"] for upsert in delivery_upserts),
            "source_rows": source.history.rows,
            "view_updated": num_updated,
            "view_inserted": num_inserted,
            "view_rows": view_rows + num_inserted,
        }


def maintain(
    root: Folder,
    namespace: str,
    loads: Mapping[str, DataFrame],
    deliveries: Mapping[str, Folder],
    join_col: str = "id",
    labels: Collection[str] = (),
) -> Chain:
    """Run the full load and then every upsert and refresh, in order."""
    return Chain.start(root, namespace, loads, deliveries, join_col, labels).run()
