"""Source table schemas, declared explicitly to avoid a schema inference job on every read."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from freshjoin.sources.feed import feed_schema

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ROWS = {
    "table1": _columns(id=LONG, table1=INT, batch1=INT, random1=TEXT),
    "table2": _columns(id=LONG, table2=INT, batch2=INT, random2=TEXT),
    "table3": _columns(
        id=LONG,
        table3=INT,
        batch3=INT,
        status3=TEXT,
        amount3=MONEY,
        due3=TimestampType(),
        tags3=ArrayType(TEXT),
        origin3=_columns(site=TEXT, lane=INT),
    ),
    "table4": _columns(
        row_id=LONG, id=LONG, table4=INT, batch4=INT, amount4=MONEY, day4=DateType()
    ),
}
RAW_SCHEMAS = {
    "table1": _columns(
        seq=LONG, delivery=INT, id=LONG, table1=TEXT, batch1=TEXT, random1=TEXT
    ),
    "table2": _columns(
        seq=LONG, delivery=INT, id=LONG, table2=TEXT, batch2=TEXT, random2=TEXT
    ),
}
SCHEMAS = {
    **{f"{table_name}_load": schema for table_name, schema in ROWS.items()},
    **{
        f"{table_name}_feed": feed_schema(schema) for table_name, schema in ROWS.items()
    },
    **{f"{table_name}_batches": schema for table_name, schema in RAW_SCHEMAS.items()},
    "table2_reload": ROWS["table2"],
}
