"""Validate and deduplicate raw deliveries before upserting them.

Raw rows have the target's columns, possibly as strings, plus ``delivery``, the batch number, and
``seq``, the source's sequence number. Rows with the same ``delivery`` and ``seq`` are duplicates.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshjoin.errors import InvalidRowsError
from freshjoin.functions.sql_text import (
    Key,
    any_null,
    key_columns,
    quote,
    string_literal,
    struct_of,
)
from freshjoin.operators.changes import latest_per_key, pair_with_preimages
from freshjoin.operators.upsert import conform_to_schema, build_lossless_cast_checks

DELIVERY = "delivery"
SEQUENCE = "seq"
ARRIVAL_ORDER = (DELIVERY, SEQUENCE)
REASON = "reason"
OUTCOME = "outcome"
RECEIVED = "received"

Labels = Collection[str]


def delivery_fingerprints(raw: DataFrame) -> dict[int, list[int]]:
    """Return each delivery's row count and ``seq`` checksum, in ascending delivery order.

    The fingerprint changes when rows are added to or removed from the delivery.
    """
    agg_exprs = [
        "count(*)",
        f"sum(hash({SEQUENCE}))",
        f"count_if({any_null(ARRIVAL_ORDER)})",
    ]
    stats = raw.groupBy(DELIVERY).agg(*map(F.expr, agg_exprs)).collect()
    if any(null_count for *_, null_count in stats):
        raise InvalidRowsError(f"every raw row needs a {DELIVERY} and a {SEQUENCE}")
    return {delivery: fingerprint for delivery, *fingerprint, _ in sorted(stats)}


def list_delivery_numbers(raw: DataFrame) -> list[int]:
    """Return the distinct delivery numbers in the order they should be applied."""
    return list(delivery_fingerprints(raw))


def get_valid_rows(
    raw: DataFrame, schema: StructType, key: Key, labels: Labels = ()
) -> DataFrame:
    """Return rows that pass validation, cast to ``schema``, with ``delivery`` and ``seq``."""
    return conform_to_schema(
        raw.filter(f"{_fault(raw, schema, key, labels)} IS NULL"),
        schema,
        keep=ARRIVAL_ORDER,
    )


def get_invalid_rows(
    raw: DataFrame, schema: StructType, key: Key, labels: Labels = ()
) -> DataFrame:
    """Return invalid raw rows with a ``reason``: ``null_<key column>`` or ``bad_<column>``."""
    validated = raw.selectExpr("*", f"{_fault(raw, schema, key, labels)} AS {REASON}")
    return validated.filter(f"{REASON} IS NOT NULL")


def deduplicate_per_delivery(valid_rows: DataFrame, key: Key) -> DataFrame:
    """Keep the valid row with the highest sequence number for each key and delivery."""
    return latest_per_key(valid_rows, [*key_columns(key), DELIVERY], [SEQUENCE])


def get_latest_valid_rows(
    raw: DataFrame, schema: StructType, key: Key, labels: Labels = ()
) -> DataFrame:
    """Return the latest valid row per key across all deliveries."""
    return latest_per_key(
        get_valid_rows(raw, schema, key, labels), key, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def get_rejected_rows(
    raw: DataFrame, schema: StructType, key: Key, labels: Labels = ()
) -> DataFrame:
    """Return the distinct rows that are not upserted, exactly as received, with a ``reason``.

    The reason is the first that applies of ``null_<key column>``, ``bad_<column>`` and
    ``superseded``. Upserted rows are excluded by an anti join on delivery and sequence number
    rather than on the key, which avoids skew from hot keys.
    """
    validated = raw.selectExpr("*", f"{_fault(raw, schema, key, labels)} AS {REASON}")
    latest = (
        get_valid_rows(raw, schema, key, labels)
        .groupBy(DELIVERY, *map(quote, key_columns(key)))
        .agg(F.expr(f"max({SEQUENCE}) AS {SEQUENCE}"))
    )
    rejected = validated.dropDuplicates(list(ARRIVAL_ORDER)).join(
        latest, list(ARRIVAL_ORDER), "left_anti"
    )
    reason_expr = f"coalesce({REASON}, 'superseded') AS {REASON}"
    return rejected.selectExpr(*map(quote, raw.columns), reason_expr)


def validate_rows(
    raw: DataFrame, schema: StructType, key: Key, labels: Labels = ()
) -> DataFrame:
    """Cast every row to ``schema``, adding its validation error, if any, and its raw JSON."""
    audit_exprs = [
        f"{_fault(raw, schema, key, labels)} AS _fault",
        "to_json(struct(*)) AS _received",
    ]
    return conform_to_schema(
        raw.selectExpr("*", *audit_exprs),
        schema,
        [*ARRIVAL_ORDER, "_fault", "_received"],
    )


def drop_invalid_rows(validated: DataFrame) -> DataFrame:
    """Filter the output of ``validate_rows`` to the rows that ``get_valid_rows`` would return."""
    return validated.filter("_fault IS NULL").drop("_fault", "_received")


def classify_upsert_outcomes(
    validated: DataFrame,
    target: DataFrame,
    key: Key,
    prior_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Classify each row's outcome when the deliveries are upserted into ``target`` in order.

    ``validated`` comes from ``validate_rows``, and ``prior_outcomes`` holds results of previous
    calls. A late-arriving row is superseded if one of those calls applied a row with the same key
    and a greater ``(delivery, seq)``.

    Each output row has ``delivery``, ``seq``, ``key`` and ``outcome``. Rows that are ``inserted``
    or ``updated`` include the table row ``before`` and ``after``. Rows that are ``invalid`` or
    ``superseded`` include a ``reason`` and the raw row as JSON in ``received``.
    """
    key = key_columns(key)
    upserts = deduplicate_per_delivery(drop_invalid_rows(validated), key)
    if prior_outcomes is not None:
        upserts = _drop_superseded_rows(upserts, prior_outcomes, key)
    applied = pair_with_preimages(target, upserts, key, ARRIVAL_ORDER)

    incoming = validated.selectExpr(
        *ARRIVAL_ORDER, f"{struct_of(key)} AS key", "_fault", "_received"
    )
    value_cols = ("key", "_fault", "_received", "before", "after")
    # Grouping by (delivery, seq) joins and deduplicates in one shuffle, without hot-key skew.
    return (
        incoming.unionByName(applied, allowMissingColumns=True)
        .groupBy(*ARRIVAL_ORDER)
        .agg(*(F.expr(f"first({name}, true) AS {name}") for name in value_cols))
        .selectExpr(
            f"int({DELIVERY}) AS {DELIVERY}",
            f"bigint({SEQUENCE}) AS {SEQUENCE}",
            "key",
            f"""CASE WHEN _fault IS NOT NULL THEN 'invalid' WHEN after IS NULL THEN 'superseded'
                     WHEN before IS NULL THEN 'inserted' ELSE 'updated' END AS {OUTCOME}""",
            f"IF(after IS NULL, coalesce(_fault, 'superseded'), NULL) AS {REASON}",
            f"IF(after IS NULL, _received, NULL) AS {RECEIVED}",
            "before",
            "after",
        )
    )


def summarize_delivery_quality(
    raw: DataFrame, schema: StructType, key: Key, labels: Labels = ()
) -> DataFrame:
    """Count distinct rows, invalid rows and duplicate keys per delivery.

    A delivery is ``accepted`` if it has no invalid rows and no duplicate keys.
    """
    key = key_columns(key)
    key_cols = [quote(name) for name in key]
    invalid_expr = f"{_fault(raw, schema, key, labels)} IS NOT NULL AS _invalid"
    key_schema = StructType([schema[name] for name in key])
    return (
        conform_to_schema(
            raw.selectExpr("*", invalid_expr),
            key_schema,
            keep=[*ARRIVAL_ORDER, "_invalid"],
        )
        .distinct()
        .groupBy(DELIVERY, *key_cols)
        .agg(F.expr("count(*) AS _rows"), F.expr("count_if(_invalid) AS _invalid"))
        .groupBy(DELIVERY)
        .agg(
            F.expr("sum(_rows) AS n_rows"),
            F.expr("sum(_invalid) AS n_invalid"),
            F.expr(f"count_if(_rows > 1 AND NOT {any_null(key)}) AS n_repeated_ids"),
        )
        .selectExpr("*", "n_invalid = 0 AND n_repeated_ids = 0 AS accepted")
    )


def _drop_superseded_rows(
    upserts: DataFrame, prior_outcomes: DataFrame, key: Sequence[str]
) -> DataFrame:
    last_applied = (
        prior_outcomes.filter(f"{REASON} IS NULL")
        .groupBy(*(F.expr(f"key.{quote(name)} AS {quote(name)}") for name in key))
        .agg(F.expr(f"max({struct_of(ARRIVAL_ORDER)}) AS _newest"))
    )
    is_newer = f"_newest IS NULL OR {struct_of(ARRIVAL_ORDER)} > _newest"
    return upserts.join(last_applied, key, "left").filter(is_newer).drop("_newest")


def _fault(raw: DataFrame, schema: StructType, key: Key, labels: Labels) -> str:
    """Build a SQL expression for the first row-level validation error, null if the row is valid."""
    checks: Sequence[tuple[str, str]] = [
        *((f"{quote(name)} IS NULL", f"null_{name}") for name in key_columns(key)),
        *(
            (f"NOT {is_valid}", f"bad_{name}")
            for name, is_valid in build_lossless_cast_checks(
                raw, schema, labels
            ).items()
        ),
    ]
    branches = " ".join(
        f"WHEN {cond} THEN {string_literal(reason)}" for cond, reason in checks
    )
    return f"CASE {branches} END"
