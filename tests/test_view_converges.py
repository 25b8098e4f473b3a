"""Test that a fully refreshed view matches a full recompute regardless of arrival order, batching or failures."""

import random
from collections import defaultdict
from contextlib import suppress

import pytest

from freshjoin import JoinSpec, JoinView, Side, Summary
from freshjoin.errors import InvalidJoinError
from tests.helpers import (
    FEED_DDL,
    SimulatedFailure,
    assert_rows_equal,
    change,
    create_df,
    write_parquet_file,
    stop,
)

SCHEMAS = {
    "parent": "id bigint, p int",
    "detail": "id bigint, d int",
    "entry": "row_id bigint, id bigint, e int",
}
HOT_ID = 7
INITIAL_ROWS = {
    "parent": [(key, 1) for key in range(0, 12)],
    "detail": [(key, key % 3) for key in range(3, 12)],
    "entry": [
        (row_id, HOT_ID if row_id % 2 else row_id % 12, row_id) for row_id in range(80)
    ],
}
ENTRY_TOTALS_SIDE = Side(
    "entry", row_key="row_id", totals=["count(*) AS n", "max(e) AS top"]
)
ENTRIES_SPEC = JoinSpec(
    [
        Side("parent"),
        Side("detail", optional=True, matched="has"),
        Side("entry", row_key="row_id"),
    ]
)
ROLLUP_SPEC = JoinSpec(
    [Side("parent"), Side("detail", where="d > 0"), ENTRY_TOTALS_SIDE],
    summary=Summary(["d"], {"entries": "sum(n)", "ids": "count(*)"}),
)


@pytest.fixture
def chance(request, any_batch_size):
    return random.Random(request.node.name)


def expected_entries(parent, detail, entry):
    return [
        (
            row_id,
            key,
            parent[key][1],
            detail.get(key, (key, None))[1],
            key in detail,
            value,
        )
        for row_id, key, value in entry.values()
        if key in parent
    ]


def expected_rollup(parent, detail, entry):
    values_by_key = defaultdict(list)
    for _, key, value in entry.values():
        if key in parent and key in detail and detail[key][1] > 0:
            values_by_key[key].append(value)
    return [
        (k, parent[k][1], detail[k][1], len(v), max(v))
        for k, v in values_by_key.items()
    ]


def generate_change_feed(rng, side):
    """Return random changes in version order and the table state after applying them."""
    state = {row[0]: row for row in INITIAL_ROWS[side]}
    feed = []
    for version in range(2, 26):
        key, value = rng.randrange(14), rng.randrange(3)
        new_join_key = rng.choice([None, HOT_ID, *range(14)])
        row = (key * 7, new_join_key, value) if side == "entry" else (key, value)
        change_type = rng.choice(
            ["insert", "update_postimage", "delete", "update_preimage"]
        )
        feed.append(change(row, change_type, version))
        if change_type == "delete":
            state.pop(row[0], None)
        elif change_type != "update_preimage":
            state[row[0]] = row
    return feed, state


@pytest.mark.parametrize(
    ("spec", "expected"),
    [(ENTRIES_SPEC, expected_entries), (ROLLUP_SPEC, expected_rollup)],
    ids=["outer one-to-many", "filtered rollup"],
)
def test_fully_refreshed_view_matches_full_recompute(
    spark, root, namespace, chance, spec, expected
):
    loads = {
        side: create_df(spark, SCHEMAS[side], INITIAL_ROWS[side]) for side in SCHEMAS
    }
    feed_dirs = {side: root / f"{side}_inbox" for side in SCHEMAS}
    view = JoinView.create(root, namespace, spec, loads, feed_dirs, ranges=3)

    final_states, batches = {}, []
    for side in SCHEMAS:
        feed, final_states[side] = generate_change_feed(chance, side)
        shuffled_changes = chance.sample(feed, len(feed))
        batches += [(side, shuffled_changes[:14]), (side, shuffled_changes[10:])]
    for side, batch in chance.sample(batches, len(batches)):
        write_parquet_file(feed_dirs[side], f"{SCHEMAS[side]}, {FEED_DDL}", batch)
        with suppress(SimulatedFailure):
            sides = chance.sample(list(SCHEMAS), chance.randint(1, 2))
            view.refresh(sides, on_merged=chance.choice([None, stop]))
    view.refresh_all()

    expected_rows = expected(**final_states)
    assert_rows_equal(view.read(), expected_rows)
    for side, state in final_states.items():
        assert_rows_equal(view.source(side).table.read(), state.values())
    if spec.summary:
        entry_counts = {
            d: [n for _, _, row_d, n, _ in expected_rows if row_d == d]
            for _, _, d, _, _ in expected_rows
        }
        assert_rows_equal(
            view.summary(),
            [(d, sum(counts), len(counts)) for d, counts in entry_counts.items()],
        )


def test_join_key_update_removes_entry_from_previous_aggregate(spark, root, namespace):
    loads = {
        "parent": create_df(spark, SCHEMAS["parent"], [(1, 0), (2, 0)]),
        "entry": create_df(spark, SCHEMAS["entry"], [(10, 1, 5), (11, 2, 6)]),
    }
    view = JoinView.create(
        root, namespace, JoinSpec([ENTRY_TOTALS_SIDE, Side("parent")]), loads, ranges=2
    )
    view.source("entry").upsert(create_df(spark, SCHEMAS["entry"], [(10, 2, 7)]))
    view.refresh("entry")
    assert_rows_equal(view.read(), [(2, 2, 7, 0)])


@pytest.mark.parametrize(
    "sides",
    [
        [Side("a")],
        [Side("a"), Side("a")],
        [Side("a"), Side("joined")],
        [Side("a", optional=True), Side("b")],
        [Side("a"), Side("b", row_key="x"), Side("c", row_key="y")],
    ],
    ids=[
        "one side",
        "same side twice",
        "reserved name",
        "optional first",
        "many to many",
    ],
)
def test_join_spec_rejects_unsupported_joins(sides):
    with pytest.raises(InvalidJoinError):
        JoinSpec(sides)
