"""All-or-nothing upserts for producers that must resend an invalid delivery in full."""

from pyspark.sql import DataFrame

from freshjoin.operators.deliveries import DELIVERY, summarize_delivery_quality
from freshjoin.plans.source import Source
from freshjoin.sources.report import create_report_df

VALIDATION_REPORT_COLUMNS = (
    "delivery int, n_rows bigint, n_invalid bigint, n_repeated_ids bigint, accepted boolean, "
    "rows_after bigint"
)


def merge_valid_deliveries(source: Source, raw_df: DataFrame) -> DataFrame:
    """Merge the valid deliveries and return a validation report with one row per delivery.

    All deliveries are validated before anything is written. A delivery with a null key, an invalid
    value or a duplicate key is rejected and leaves the table and change feed unchanged.
    """
    quality_df = summarize_delivery_quality(
        raw_df, source.table.schema, source.table.key, source.table.labels
    )
    report_rows = sorted(
        (row.asDict() for row in quality_df.collect()), key=lambda row: row[DELIVERY]
    )
    source.apply_deliveries(
        raw_df, [row[DELIVERY] for row in report_rows if row["accepted"]]
    )
    row_counts = source.history.sizes_after([row[DELIVERY] for row in report_rows])
    for row in report_rows:
        row["rows_after"] = row_counts[row[DELIVERY]]
    return create_report_df(source.spark, report_rows, VALIDATION_REPORT_COLUMNS)
