"""Tests that casting to a target schema matches nested fields by name and rejects lossy casts."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from freshjoin import Source
from freshjoin.errors import InvalidRowsError, SchemaMismatchError
from freshjoin.operators import deliveries
from freshjoin.operators.upsert import (
    conform_to_schema,
    build_lossless_cast_checks,
    upsert,
)
from freshjoin.sources.layout import check_extract
from tests.helpers import assert_rows_equal, create_df

ORIGIN_TYPE = "struct<site: string, lane: int>"


def cast(spark, value_expr, target_type):
    df = spark.range(1).selectExpr(f"{value_expr} AS v")
    schema = StructType.fromDDL(f"v {target_type}")
    return conform_to_schema(
        df.selectExpr("*", f"{build_lossless_cast_checks(df, schema)['v']} AS ok"),
        schema,
        ["ok"],
    ).first()


@pytest.mark.parametrize(
    ("value", "target", "expected"),
    [
        ("named_struct('lane', 7, 'site', 'north')", ORIGIN_TYPE, ("north", 7)),
        (
            "named_struct('lane', '7', 'site', NULL, 'extra', NULL)",
            ORIGIN_TYPE,
            (None, 7),
        ),
        (
            "array(NULL, named_struct('lane', 1, 'site', 'a'))",
            f"array<{ORIGIN_TYPE}>",
            [None, ("a", 1)],
        ),
        ("array(array('1', NULL), array())", "array<array<int>>", [[1, None], []]),
        ("map('1', 2.0, '2', NULL)", "map<int, int>", {1: 2, 2: None}),
        ("3.0D", "int", 3),
        ("'-5'", "int", -5),
        ("'1.500'", "decimal(9, 2)", Decimal("1.50")),
        ("'2025-03-01'", "date", date(2025, 3, 1)),
    ],
)
def test_lossless_cast_preserves_values_and_matches_fields_by_name(
    spark, value, target, expected
):
    assert cast(spark, value, target) == (expected, True)


@pytest.mark.parametrize(
    ("value", "target"),
    [
        ("3.7D", "int"),
        ("'3.7'", "int"),
        ("1.234", "decimal(9, 2)"),
        ("'1.234'", "decimal(9, 2)"),
        ("3000000000L", "int"),
        ("0.1D", "float"),
        ("'2025-03-01 12:00'", "date"),
        ("array('1', 'x')", "array<int>"),
        ("named_struct('lane', 'x', 'site', 'north')", ORIGIN_TYPE),
        ("named_struct('lane', 7, 'site', 'north', 'extra', 1)", ORIGIN_TYPE),
        ("map('x', 1)", "map<int, int>"),
        ("map('1', 1, '01', 2)", "map<int, int>"),
        ("map('a', array(0.5))", "map<string, array<int>>"),
    ],
)
def test_lossy_cast_fails_validation(spark, value, target):
    assert cast(spark, value, target).ok is False


@pytest.mark.parametrize("value", ["named_struct('lane', 7)", "array(1)", "'north'"])
def test_incompatible_type_raises_schema_mismatch(spark, value):
    with pytest.raises(SchemaMismatchError):
        cast(spark, value, ORIGIN_TYPE)


def test_upsert_rejects_lossy_casts(spark, root):
    target_df = create_df(
        spark, f"id bigint, n int, origin {ORIGIN_TYPE}", [(1, 0, None)]
    )
    source = Source.load(root, check_extract(target_df, "id"))
    reordered_schema = "id bigint, n double, origin struct<lane: int, site: string>"
    source.upsert(
        create_df(spark, reordered_schema, [(1, 3.0, {"lane": 7, "site": "north"})])
    )
    lossy_df = create_df(spark, reordered_schema, [(1, 3.7, None)])
    with pytest.raises(InvalidRowsError):
        source.upsert(lossy_df)
    with pytest.raises(Exception, match="does not fit"):
        upsert(target_df, lossy_df, "id").collect()
    assert_rows_equal(source.table.read(), [(1, 3, ("north", 7))])


def test_digits_only_validation_applies_only_to_label_columns(spark):
    raw_schema = "seq bigint, delivery int, id string, amount string, batch string"
    raw_df = create_df(
        spark, raw_schema, [(1, 2, "-5", "-2000000000", "7"), (2, 2, "6", "1", "-7")]
    )
    target_schema = StructType.fromDDL("id bigint, amount int, batch int")
    assert_rows_equal(
        deliveries.get_latest_valid_rows(raw_df, target_schema, "id", ["batch"]),
        [(-5, -2_000_000_000, 7)],
    )
