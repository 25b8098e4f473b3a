"""DuckDB SQL fragments for building the reference queries that define each job's expected output."""

CUTOFF = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"
FEED_COLUMNS = "_change_type, _commit_version, _commit_timestamp"
NOT_PREIMAGE = "_change_type <> 'update_preimage'"
NEWEST_VERSION_FIRST = "_commit_version DESC, _change_type DESC"
NEWEST_TIME_FIRST = f"_commit_timestamp DESC NULLS LAST, {NEWEST_VERSION_FIRST}"
UTC_DAY = "CAST(make_timestamp(epoch_us(_commit_timestamp)) AS DATE)"
NEWEST_KEYS_BOUND = """(
    SELECT (n - ((n % 10000) + 10000) % 10000) // 10000
    FROM (SELECT 9998 * (CAST(coalesce(max(id), -1) AS HUGEINT) + 1) AS n FROM table1_load))"""


def row_key(side: int) -> str:
    """Return the name of the source's primary key column."""
    return "row_id" if side == 4 else "id"


def cutoff_version(side: int) -> str:
    """Return SQL for the source's highest version committed at or before the cutoff."""
    return f"""(SELECT coalesce(max(_commit_version), 0) FROM table{side}_feed
                WHERE _commit_timestamp <= {CUTOFF})"""


def latest(side: int, where: str = "true", order: str = NEWEST_VERSION_FIRST) -> str:
    """Return SQL for the latest change per key among the change feed rows matching ``where``."""
    return f"""(SELECT * FROM table{side}_feed WHERE {NOT_PREIMAGE} AND {where}
                QUALIFY row_number() OVER (PARTITION BY {row_key(side)} ORDER BY {order}) = 1)"""


def row_images(changes: str) -> str:
    """Return SQL that drops the change feed metadata columns from ``changes``."""
    return f"(SELECT * EXCLUDE ({FEED_COLUMNS}) FROM {changes})"


def merged(target: str, source: str, key: str = "id") -> str:
    """Return SQL for the result of upserting ``source`` into ``target``."""
    return f"""(SELECT * FROM {target} WHERE {key} NOT IN (SELECT {key} FROM {source})
                UNION ALL BY NAME SELECT * FROM {source})"""


def current(side: int, where: str = "true", order: str = NEWEST_VERSION_FIRST) -> str:
    """Return SQL that applies the source's latest changes, including deletes, to its initial load."""
    changes = latest(side, where, order)
    key = row_key(side)
    return f"""(SELECT * FROM table{side}_load WHERE {key} NOT IN (SELECT {key} FROM {changes})
        UNION ALL
        SELECT * EXCLUDE ({FEED_COLUMNS}) FROM {changes} WHERE _change_type <> 'delete')"""


def daily_snapshots(side: int) -> str:
    """Return SQL for the source's end-of-day snapshots.

    Requires a ``days`` table with a date ``day`` and a snapshot number ``n``. A null ``day``
    selects the initial load.
    """
    return f"""(
        SELECT * FROM days JOIN (
            SELECT * FROM table{side}_load
            UNION ALL BY NAME SELECT * FROM table{side}_feed WHERE {NOT_PREIMAGE})
        ON _commit_timestamp IS NULL OR {UTC_DAY} <= day
        QUALIFY row_number() OVER (PARTITION BY n, id ORDER BY {NEWEST_VERSION_FIRST}) = 1
            AND _change_type IS DISTINCT FROM 'delete')"""


def is_valid_label(column: str) -> str:
    """Return a SQL predicate checking that a raw label is null or can be parsed as an int."""
    return f"({column} IS NULL OR regexp_full_match({column}, ' *[0-9]{{1,9}} *'))"


def is_valid(side: int) -> str:
    """Return a SQL predicate checking that a raw row has a non-null id and valid labels."""
    return f"(id IS NOT NULL AND {is_valid_label(f'table{side}')} AND {is_valid_label(f'batch{side}')})"


def valid(side: int) -> str:
    """Return SQL for the source's valid raw rows, with the label columns cast to int."""
    return f"""(SELECT id, TRY_CAST(trim(table{side}) AS INT) AS table{side},
                       TRY_CAST(trim(batch{side}) AS INT) AS batch{side},
                       random{side}, delivery, seq
                FROM table{side}_batches WHERE {is_valid(side)})"""


def upserted_rows(side: int, where: str = "true") -> str:
    """Return SQL for the initial load after upserting the deliveries matching ``where``."""
    latest_rows = f"""(SELECT * EXCLUDE (delivery, seq) FROM {valid(side)} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery DESC, seq DESC) = 1)"""
    return merged(f"table{side}_load", latest_rows)


def captured_changes(side: int) -> str:
    """Return SQL for the change feed from upserting each delivery, versioned by delivery number."""
    columns = f"id, table{side}, batch{side}, random{side}"
    return f"""(
        WITH states AS (
            SELECT {columns}, CAST(NULL AS BIGINT) AS version FROM table{side}_load
            UNION ALL
            SELECT {columns}, delivery FROM {valid(side)}
            QUALIFY row_number() OVER (PARTITION BY id, delivery ORDER BY seq DESC) = 1),
        steps AS (
            SELECT *, row_number() OVER w AS n, lead(version) OVER w AS replaced_in FROM states
            WINDOW w AS (PARTITION BY id ORDER BY version NULLS FIRST))
        SELECT {columns}, if(n = 1, 'insert', 'update_postimage') AS _change_type,
               version AS _commit_version
        FROM steps WHERE version IS NOT NULL
        UNION ALL
        SELECT {columns}, 'update_preimage', replaced_in
        FROM steps WHERE replaced_in IS NOT NULL)"""


def validity_periods(side: int) -> str:
    """Return SQL for each non-deleted row version and its validity period in epoch microseconds."""
    return f"""(
        SELECT * FROM (
            SELECT *, coalesce(epoch_us(_commit_timestamp), -9e18::BIGINT) AS since,
                   coalesce(lag(epoch_us(_commit_timestamp)) OVER w, 9e18::BIGINT) AS until
            FROM (SELECT * FROM table{side}_load
                  UNION ALL BY NAME SELECT * FROM table{side}_feed WHERE {NOT_PREIMAGE})
            WINDOW w AS (PARTITION BY id ORDER BY {NEWEST_TIME_FIRST}))
        WHERE since < until AND _change_type IS DISTINCT FROM 'delete')"""
