"""Helpers for accessing plain Parquet tables by catalog name or path."""

import json
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshjoin.errors import AlreadyExistsError
from freshjoin.functions.sql_text import (
    quote_columns,
    quote,
    quote_table,
    string_literal,
)
from freshjoin.sources.folder import Folder, unique_name

KEY_TAIL_QUERY = """
SELECT * FROM IDENTIFIER(:table) WHERE IDENTIFIER(:key) >= :bound ORDER BY IDENTIFIER(:key)
"""


class TableMetadata(NamedTuple):
    """Catalog metadata for a table: its type, qualified location and column names."""

    kind: str
    location: str | None
    columns: list[str]


def create_namespace(namespace: str, root: Folder) -> None:
    """Create a namespace located at ``root`` if it does not exist."""
    root.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_table(namespace)} "
        f"LOCATION {string_literal(root.qualified)}"
    )


def replace_table(
    rows: DataFrame, name: str, home: Folder, **options: object
) -> DataFrame:
    """Create or replace a catalog table from ``rows`` and return it as a DataFrame.

    Data is written to a new directory under ``home``, and the table is repointed once the write
    completes. This lets ``rows`` read from the table itself, and a failed write leaves the
    existing data intact.
    """
    validate_table_name(name, home)
    folder = home / unique_name("load")
    write_to_new_folder(rows, folder, **options)
    register_folder(name, folder, rows.schema, home=home)
    return read_table(home.spark, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(quote_table(name))


def get_table_location(spark: SparkSession, name: str) -> Folder:
    """Return the storage location of a catalog table."""
    return Folder(spark, _describe_table(spark, name).location)


def write_to_new_folder(
    rows: DataFrame, folder: Folder, **options: object
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The directory must not already exist."""
    try:
        rows.write.mode("errorifexists").options(**options).parquet(folder.path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise AlreadyExistsError(f"{folder} holds data already") from error
    return folder.read(rows.schema)


def validate_table_name(name: str, home: Folder) -> TableMetadata | None:
    """Check for a table name conflict and return the existing table's metadata, if any.

    Raises ``AlreadyExistsError`` if the table is located outside ``home``. Managed tables are also
    rejected, because repointing one drops it, which makes Spark delete its files.
    """
    if not home.spark.catalog.tableExists(quote_table(name)):
        return None
    metadata = _describe_table(home.spark, name)
    if metadata.kind != "EXTERNAL" or not f"{metadata.location}/".startswith(
        f"{home.qualified}/"
    ):
        raise AlreadyExistsError(f"{name} names another table, at {metadata.location}")
    return metadata


def register_folder(
    name: str,
    folder: Folder,
    schema: StructType,
    *,
    partitioned_by: str | None = None,
    home: Folder | None = None,
) -> bool:
    """Register a Parquet directory as an external table and return whether the catalog changed.

    This is idempotent and does not modify data files. An existing table with a different location
    or different columns is replaced only if it is located under ``home``.
    """
    spark, table = folder.spark, quote_table(name)
    existing = validate_table_name(name, home or folder)
    if existing and (existing.location, existing.columns) == (
        folder.qualified,
        schema.names,
    ):
        return False
    if existing:
        spark.sql(f"DROP TABLE {table}")
    partition_clause = (
        f"PARTITIONED BY ({quote(partitioned_by)})" if partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toNullable().toDDL()}) USING parquet "
        f"{partition_clause} LOCATION {string_literal(folder.qualified)}"
    )
    return True


def validate_view_name(spark: SparkSession, name: str, table: str) -> None:
    """Raise if ``name`` is in use, unless it is a view and the backing ``table`` exists."""
    table_exists = spark.catalog.tableExists
    if table_exists(quote_table(name)):
        if _describe_table(spark, name).kind != "VIEW" or not table_exists(
            quote_table(table)
        ):
            raise AlreadyExistsError(f"{name} names another table")


def register_view(
    spark: SparkSession, name: str, table: str, columns: Iterable[str]
) -> None:
    """Create or replace a view that selects the given columns from a table."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table(name)} "
        f"AS SELECT {quote_columns(columns)} FROM {quote_table(table)}"
    )


def register_partitions(
    spark: SparkSession, name: str, column: str, values: Iterable[int]
) -> None:
    """Add partitions written directly to storage to the catalog and refresh the table."""
    table = quote_table(name)
    partitions = " ".join(
        f"PARTITION ({quote(column)} = {int(value)})" for value in values
    )
    if partitions:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
    spark.catalog.refreshTable(table)


def query_key_tail(
    spark: SparkSession,
    name: str,
    key: str,
    min_key: object,
    query: str = KEY_TAIL_QUERY,
) -> DataFrame:
    """Query a table's newest keys, passing the identifiers and lower bound as SQL parameters."""
    return spark.sql(
        query, args={"table": quote_table(name), "key": quote(key), "bound": min_key}
    )


def _describe_table(spark: SparkSession, name: str) -> TableMetadata:
    info = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)} AS JSON").first()[0]
    )
    location = (
        info.get("location") and Folder(spark, unquote(info["location"])).qualified
    )
    return TableMetadata(
        info["type"], location, [column["name"] for column in info["columns"]]
    )
