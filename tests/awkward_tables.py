"""Generate a small synthetic dataset that satisfies only the tables' key constraints.

It covers negative and very large ids, commit timestamps out of version order, unknown change types,
versions below 2, duplicate rows, malformed numeric labels, and a delivery with no valid rows.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [-(2**61), -10_001, -1, *range(40), 9_999, 10_000, 2**53 + 1, 2**62 + 1]
NEW_IDS = [-7, *range(50, 60), 2**62 + 3, 2**62 + 5]
TEXTS = [None, "", "a", "A", "a ", " a", "é", "é", 'it\'s\n"so"']
VALID_LABELS = [None, "1", "2", "3", " 4", "5  ", "007", "999999999"]
INVALID_LABELS = [
    "",
    " ",
    "x",
    "3.0",
    "-1",
    "+1",
    "1 1",
    "\t2",
    "2\n",
    "３",
    "1000000000",
]
CHANGE_TYPES = [
    *["insert", "delete", "update_preimage", "update_postimage"] * 4,
    "Insert",
    "upsert",
    "",
]
CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    *(CUTOFF + timedelta(microseconds=micros) for micros in (-1, 0, 1)),
    *(
        CUTOFF + timedelta(hours=hours)
        for hours in (-139, -49, -24, -1.5, 2, 24, 26, 72)
    ),
]
FEED_FIELDS = {
    "_change_type": pa.string(),
    "_commit_version": pa.int64(),
    "_commit_timestamp": pa.timestamp("us", "UTC"),
}
AMOUNTS = [None, Decimal("0.00"), Decimal("-1.10"), Decimal("9999999999999999.99")]
ORIGIN_TYPE = pa.struct([("site", pa.string()), ("lane", pa.int32())])
PAYLOADS = {
    1: {"random1": (pa.string(), TEXTS)},
    2: {"random2": (pa.string(), TEXTS)},
    3: {
        "status3": (pa.string(), ["open", "open", "Open", "open ", "held", "", None]),
        "amount3": (pa.decimal128(18, 2), AMOUNTS),
        "due3": (pa.timestamp("us", "UTC"), [None, *TIMESTAMPS]),
        "tags3": (pa.list_(pa.string()), [None, [], [None], ["b", "a", "b"]]),
        "origin3": (
            ORIGIN_TYPE,
            [None, {"site": None, "lane": None}, {"site": "x", "lane": 1}],
        ),
    },
    4: {
        "amount4": (pa.decimal128(18, 2), AMOUNTS),
        "day4": (
            pa.date32(),
            [None, date(1960, 1, 1), date(2024, 2, 29), date(2024, 12, 31)],
        ),
    },
}


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {"events": _generate_events(rng), "orders": _generate_orders(rng)}
    for side in PAYLOADS:
        keys = [5_000_000_000 + n for n in range(120)] if side == 4 else IDS
        initial_rows = [_row(rng, side, key) for key in keys if rng.random() < 0.8]
        tables[f"table{side}_load"] = (_get_side_fields(side), initial_rows)
        tables[f"table{side}_feed"] = _feed(rng, side, keys + NEW_IDS)
    for side in (1, 2):
        tables[f"table{side}_batches"] = _batches(rng, side)
    fields, initial_rows = tables["table2_load"]
    reloaded_rows = [
        row if rng.random() < 0.6 else _row(rng, 2, row["id"])
        for row in initial_rows[5:]
    ]
    new_rows = [_row(rng, 2, key, [None]) for key in NEW_IDS]
    tables["table2_reload"] = (fields, _with_duplicates(rng, reloaded_rows + new_rows))

    for name, (fields, rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )


def _get_side_fields(side: int) -> dict:
    key_fields = (
        {"row_id": pa.int64(), "id": pa.int64()} if side == 4 else {"id": pa.int64()}
    )
    label_fields = {f"table{side}": pa.int32(), f"batch{side}": pa.int32()}
    return (
        key_fields
        | label_fields
        | {name: dtype for name, (dtype, _) in PAYLOADS[side].items()}
    )


def _row(rng: random.Random, side: int, key: int, labels=(1,)) -> dict:
    row = {
        "id": key,
        f"table{side}": rng.choice(labels),
        f"batch{side}": rng.choice(labels),
    }
    if side == 4:
        row.update(row_id=key, id=rng.choice([*[17] * 30, None, None, *IDS, *NEW_IDS]))
    return row | {
        name: rng.choice(values) for name, (_, values) in PAYLOADS[side].items()
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _feed(rng: random.Random, side: int, keys: list[int]) -> tuple[dict, list[dict]]:
    changes = {}
    for _ in range(260):
        key = keys[20] if rng.random() < 0.3 else rng.choice(keys)
        change_type = rng.choice(CHANGE_TYPES)
        version = rng.choice([0, 1, *range(2, 40, 3)])
        commit_ts = rng.choice(
            TIMESTAMPS if version < 20 else [t for t in TIMESTAMPS if t > CUTOFF]
        )
        metadata = dict(zip(FEED_FIELDS, (change_type, version, commit_ts)))
        changes[key, version, change_type] = (
            _row(rng, side, key, [1, 1, 1, 2, None]) | metadata
        )
    return _get_side_fields(side) | FEED_FIELDS, _with_duplicates(
        rng, list(changes.values())
    )


def _batches(rng: random.Random, side: int) -> tuple[dict, list[dict]]:
    keys = IDS + NEW_IDS
    mixed_labels = VALID_LABELS * 6 + INVALID_LABELS
    deliveries = {
        side: (rng.sample(keys, 15), VALID_LABELS),
        3: (rng.choices([*keys, *[17] * 20, None, None], k=90), mixed_labels),
        7: (
            [*rng.sample(keys, 4), None],
            INVALID_LABELS if side == 2 else mixed_labels,
        ),
    }
    fields = {"seq": pa.int64(), "delivery": pa.int32(), "id": pa.int64()}
    fields |= {f"{name}{side}": pa.string() for name in ("table", "batch", "random")}
    seq_numbers = iter(rng.sample(range(-50, 500), 200))
    rows = [
        (next(seq_numbers), delivery, key, *rng.choices(labels, k=2), rng.choice(TEXTS))
        for delivery, (ids, labels) in deliveries.items()
        for key in ids
    ]
    return fields, _with_duplicates(rng, [dict(zip(fields, row)) for row in rows])


def _generate_events(rng: random.Random) -> tuple[dict, list[dict]]:
    columns = {
        "event_id": (pa.int64(), [1, 2]),
        "ts": (
            pa.timestamp("us"),
            [None, datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3)],
        ),
        "user_id": (pa.int64(), [None, -1, 1, 2, 3, 2**40]),
        "event_type": (pa.string(), TEXTS),
        "value": (pa.float64(), [None, -1.5, 2.0, float("inf"), float("nan")]),
    }
    rows = [
        {name: rng.choice(values) for name, (_, values) in columns.items()}
        for _ in range(300)
    ]
    return {name: dtype for name, (dtype, _) in columns.items()}, rows


def _generate_orders(rng: random.Random) -> tuple[dict, list[dict]]:
    fields = {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderstatus": pa.string(),
    }
    rows = [(key, rng.choice([None, 1]), rng.choice(TEXTS)) for key in IDS]
    return fields, [dict(zip(fields, row)) for row in rows]
