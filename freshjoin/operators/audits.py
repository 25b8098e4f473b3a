"""Data quality checks for keys, change feeds and views. Each check returns a DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.compare import null_safe_equals
from freshjoin.functions.sql_text import (
    Key,
    key_columns,
    quote,
    string_literal,
    struct_of,
)
from freshjoin.operators.changed_keys import ChangedKeys
from freshjoin.operators.changes import (
    CHANGE_TYPE,
    CHANGE_TYPES,
    DELETE,
    FEED_COLUMNS,
    INSERT,
    IS_NOT_DELETE,
    POSTIMAGE,
    PREIMAGE,
    TIMESTAMP,
    VERSION,
    filter_changed_pairs,
    get_latest_states,
    pair_rows,
    payload_columns,
)
from freshjoin.operators.history import TrackedTable
from freshjoin.operators.timeline import (
    Timeline,
    apply_over_timelines,
    last_non_null_before,
)


def check_join_keys(
    extracts: Mapping[str, DataFrame], key: str, anchor: str
) -> DataFrame:
    """Return one row per extract reporting whether ``key`` is unique and non-null.

    ``n_matched_ids`` counts the keys that also appear in the ``anchor`` extract. All extracts are
    aggregated together in one shuffle, so no join is needed.
    """
    names = list(extracts)
    tagged = (
        df.selectExpr(quote(key), f"{i} AS _n")
        for i, df in enumerate(extracts.values())
    )
    key_counts = (
        reduce(DataFrame.union, tagged)
        .groupBy(quote(key))
        .agg(*(F.expr(f"count_if(_n = {i}) AS _rows{i}") for i in range(len(names))))
        .selectExpr("*", f"{quote(key)} IS NOT NULL AS _keyed")
    )
    report_exprs = (
        f"""struct({string_literal(name)} AS source,
            zeroifnull(sum(_rows{i})) AS n_rows,
            zeroifnull(sum(IF(_keyed, 0, _rows{i}))) AS n_null_ids,
            count_if(_keyed AND _rows{i} > 0) AS n_ids,
            count_if(_keyed AND _rows{i} > 1) AS n_repeated_ids,
            count_if(_keyed AND _rows{i} > 0 AND _rows{names.index(anchor)} > 0) AS n_matched_ids,
            zeroifnull(max(IF(_keyed, _rows{i}, 0))) AS max_rows_per_id)"""
        for i, name in enumerate(names)
    )
    return key_counts.selectExpr(
        f"inline(array({', '.join(report_exprs)}))"
    ).selectExpr("*", "n_null_ids = 0 AND n_repeated_ids = 0 AS usable")


def summarize_versions(feed: DataFrame, key: str) -> DataFrame:
    """Return each version's commit time and key counts for inserts, updates and deletes.

    No-op updates are also counted as ``unchanged``.
    """
    payload = struct_of(payload_columns(feed, key))
    changes = feed.groupBy(quote(key), VERSION).agg(
        F.expr(f"max({TIMESTAMP}) AS {TIMESTAMP}"),
        F.expr(f"bool_or({CHANGE_TYPE} = '{INSERT}') AS _inserts"),
        F.expr(f"bool_or({CHANGE_TYPE} = '{DELETE}') AS _deletes"),
        F.expr(
            f"first(IF({CHANGE_TYPE} = '{PREIMAGE}', {payload}, NULL), true) AS _preimage"
        ),
        F.expr(
            f"first(IF({CHANGE_TYPE} = '{POSTIMAGE}', {payload}, NULL), true) AS _postimage"
        ),
    )
    is_noop = null_safe_equals(
        "_preimage", "_postimage", changes.schema["_preimage"].dataType
    )
    return changes.groupBy(F.expr(f"{VERSION} AS version")).agg(
        F.expr(f"max({TIMESTAMP}) AS committed_at"),
        F.expr("count_if(_inserts) AS inserted"),
        F.expr("count(_postimage) AS updated"),
        F.expr("count_if(_deletes) AS deleted"),
        F.expr(f"count_if(_postimage IS NOT NULL AND {is_noop}) AS unchanged"),
    )


def check_change_pairs(feed: DataFrame, key: Key) -> DataFrame:
    """Find malformed changes, returning one row per key, version and ``problem``."""
    group_cols = [*map(quote, key_columns(key)), VERSION]
    # Known change types are counted in one group; each unknown type gets its own group.
    unknown_type = F.expr(
        f"IF({CHANGE_TYPE} IN {CHANGE_TYPES}, NULL, {CHANGE_TYPE}) AS _unknown"
    )
    counts = (
        F.expr(f"count_if({CHANGE_TYPE} = '{kind}') AS _{kind}")
        for kind in CHANGE_TYPES
    )
    max_count = f"greatest({', '.join(f'_{kind}' for kind in CHANGE_TYPES)})"
    checks_expr = f"""stack(4,
        'missing_postimage', _{PREIMAGE} > 0 AND _{POSTIMAGE} = 0,
        'missing_preimage', _{POSTIMAGE} > 0 AND _{PREIMAGE} = 0,
        'repeated', IF(_unknown IS NULL, {max_count}, _rows) > 1,
        'unknown_type', _unknown IS NOT NULL) AS (problem, _found)"""
    return (
        feed.groupBy(*group_cols, unknown_type)
        .agg(F.expr("count(*) AS _rows"), *counts)
        .selectExpr(*group_cols, checks_expr)
        .filter("_found")
        .drop("_found")
        .distinct()
    )


def check_feed_continuity(
    table: TrackedTable, key: str, slice_rows: int | None = None
) -> DataFrame:
    """Detect missing changes by finding feed rows that conflict with their key's prior state.

    Preimages and deletes are flagged as ``no_row`` or ``other_values``, inserts as ``row_exists``.
    """
    payload = struct_of(payload_columns(table.load, key))
    # Each row is validated (phase 1), applied (phase 2) or both. Within a version, all
    # validation happens first.
    phases_expr = f"""explode(CASE WHEN {CHANGE_TYPE} = '{PREIMAGE}' THEN array(1)
        WHEN {CHANGE_TYPE} IN ('{INSERT}', '{DELETE}') THEN array(1, 2) ELSE array(2) END)"""
    events = (
        ChangedKeys([table.feed], key)
        .touched(table.load)
        .unionByName(table.feed, allowMissingColumns=True)
        .selectExpr("*", f"{phases_expr} AS _turn")
        .selectExpr(
            quote(key),
            VERSION,
            "_turn",
            CHANGE_TYPE,
            f"IF(_turn = 1, {payload}, NULL) AS _image",
            f"IF(_turn = 2, struct({IS_NOT_DELETE} AS live, {payload} AS row), NULL) AS _state",
            f"IF({CHANGE_TYPE} = '{DELETE}', {VERSION}, NULL) AS _delete",
        )
    )
    matches_prior = null_safe_equals(
        "_image", "_prior.row", events.schema["_image"].dataType
    )
    problem_expr = f"""CASE WHEN _turn = 2 THEN NULL
        WHEN {CHANGE_TYPE} = '{INSERT}'
            THEN IF(_prior.live AND _last_delete IS DISTINCT FROM {VERSION}, 'row_exists', NULL)
        WHEN _prior.live IS NOT TRUE THEN 'no_row'
        WHEN NOT {matches_prior} THEN 'other_values' END AS problem"""

    def check_events(df: DataFrame, timeline: Timeline) -> DataFrame:
        with_prior = timeline.scan(
            df,
            _prior=last_non_null_before("_state"),
            _last_delete=last_non_null_before("_delete"),
        )
        return with_prior.selectExpr(quote(key), VERSION, CHANGE_TYPE, problem_expr)

    checked = apply_over_timelines(
        events, key, [VERSION, "_turn", CHANGE_TYPE], check_events, slice_rows
    )
    return checked.filter("problem IS NOT NULL").distinct()


def find_drift(actual: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Return ``problem``, ``before`` and ``after`` for each key that differs between two views.

    The problem is ``missing``, ``extra`` or ``stale``; ``before`` is the row from ``actual``.
    """
    return filter_changed_pairs(pair_rows(actual, expected, key)).selectExpr(
        quote(key),
        """CASE WHEN before IS NULL THEN 'missing' WHEN after IS NULL THEN 'extra'
                ELSE 'stale' END AS problem""",
        "before",
        "after",
    )


def find_unmatched_keys(left: TrackedTable, right: TrackedTable, key: str) -> DataFrame:
    """Return keys present on only one ``side`` (1 or 2) and why they are missing from the other."""
    left_states, right_states = (
        get_latest_states(
            t.load.select(quote(key)), t.feed.select(quote(key), *FEED_COLUMNS), key
        ).selectExpr(
            quote(key), f"{IS_NOT_DELETE} AS _live{side}", f"{TIMESTAMP} AS _at{side}"
        )
        for side, t in ((1, left), (2, right))
    )
    return (
        left_states.join(right_states, key, "full")
        .filter("(_live1 IS TRUE) != (_live2 IS TRUE)")
        .selectExpr(
            quote(key),
            "IF(_live1, 1, 2) AS side",
            "IF(_live1 IS NULL OR _live2 IS NULL, 'not_arrived', 'deleted') AS reason",
            "IF(_live1, _at2, _at1) AS deleted_at",
        )
    )
