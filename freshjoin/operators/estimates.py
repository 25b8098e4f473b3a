"""Low-cost estimates for refresh planning. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.periods import utc_day
from freshjoin.functions.sql_text import quote
from freshjoin.operators.changes import SIDE, TIMESTAMP, drop_preimages, union_feeds

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_096
# A proportion estimated from this many sampled keys has a standard error of at most 0.4%.
PROBE_KEYS = 16_384
# A single task merges the sketches from all scan tasks, so cap the number of scan partitions.
MAX_SKETCHES = 8_192


def estimate_changed_keys_per_day(feeds: Sequence[DataFrame], key: str) -> DataFrame:
    """Estimate daily (``day_ids``) and cumulative distinct changed keys per side and UTC day."""
    daily_sketches = (
        drop_preimages(union_feeds(feeds, key))
        .groupBy(SIDE, F.expr(f"{utc_day(TIMESTAMP)} AS change_day"))
        .agg(
            F.expr(f"hll_sketch_agg(xxhash64({quote(key)}), {REGISTER_BITS}) AS _keys")
        )
    )
    cumulative_window = (
        f"OVER (PARTITION BY {SIDE} ORDER BY change_day ROWS UNBOUNDED PRECEDING)"
    )
    return daily_sketches.selectExpr(
        SIDE,
        "change_day",
        "hll_sketch_estimate(_keys) AS day_ids",
        f"hll_sketch_estimate(hll_union_agg(_keys) {cumulative_window}) AS total_ids",
    )


def estimate_key_boundaries(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Estimate integer key boundaries that split rows into ``num_ranges`` roughly equal ranges."""
    probabilities = ", ".join(f"{k / num_ranges}D" for k in range(1, num_ranges))
    return (
        df.coalesce(MAX_SKETCHES)
        .selectExpr(
            f"kll_sketch_agg_bigint({quote(key)}, {QUANTILE_SKETCH_SIZE}) AS _sketch"
        )
        .filter("kll_sketch_get_n_bigint(_sketch) > 0")
        .selectExpr(
            f"posexplode(kll_sketch_get_quantile_bigint(_sketch, array({probabilities})))"
        )
        .selectExpr("pos + 1 AS k", "col AS boundary_id")
    )


def refresh_size(feed: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Estimate a feed's distinct keys (``changed_ids``) and those in ``other`` (``joined_ids``).

    Returns one row. Both inputs are sampled by the same key hash, so matching keys are sampled
    together. The sampling rate depends on the number of changed keys, which keeps the estimate
    accurate even when the other side is a million times larger.
    """
    hashes = drop_preimages(feed).selectExpr(f"xxhash64({quote(key)}) AS _hash")
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(_hash, {REGISTER_BITS}))"
    num_changed = hashes.coalesce(MAX_SKETCHES).selectExpr(estimate_expr).first()[0]
    in_sample = (
        f"_hash <= {min(2**64 * PROBE_KEYS // max(num_changed, 1), 2**64 - 1) - 2**63}L"
    )
    other_sample = other.selectExpr(
        f"xxhash64({quote(key)}) AS _hash", "true AS _found"
    ).filter(in_sample)
    joined = (
        hashes.filter(in_sample)
        .distinct()
        .join(other_sample.distinct(), "_hash", "left")
    )
    return joined.selectExpr(
        f"{num_changed}L AS changed_ids",
        f"{num_changed}L * count(_found) DIV greatest(count(*), 1) AS joined_ids",
    )
