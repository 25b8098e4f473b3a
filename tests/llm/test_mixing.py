"""Test that source targets follow the weights up to their caps and that sampling meets them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from freshjoin.llm.mixing import assign_cyclic_weights, mix_sources, explode_epochs
from freshjoin.llm.prefix_sums import with_prefix_sums
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.corpus import make_edge_case_rows, prose, with_conflicting_columns


def create_docs_with_source(spark, rows=()):
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )


def weights(spark, rows):
    return create_df(spark, "source string, weight double", rows)


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_accumulate_across_partitions_of_large_group(spark):
    rows = [(None if n % 3 else "rare", n, None if n == 4 else 2) for n in range(300)]
    input_df = create_df(spark, "source string, n int, size int", rows)
    actual_df = with_prefix_sums(input_df, {"before": F.col("size")}, ["n"], ["source"])
    totals, expected = Counter(), []
    for source, n, size in rows:
        expected.append((source, n, size, totals[source]))
        totals[source] += size or 0
    assert_rows_equal(actual_df, expected)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = create_docs_with_source(
        spark, [(1, "", source) for source in ("a", None, "é", "B", "a", "")]
    )
    expected = [("", 3), ("B", 1), ("a", 2), ("é", 3), (None, 1)]
    assert_rows_equal(assign_cyclic_weights(docs_df, (3, 1, 2)), expected)


@pytest.mark.usefixtures("many_partitions")
def test_redistributes_excess_budget_and_allocates_full_epochs_first(spark):
    counts = {"tiny": 5, "small": 20, "large": 60, None: 15}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = create_docs_with_source(
        spark, [(n, prose(n, 10), source) for n, source in enumerate(sources)]
    )
    weights_df = weights(spark, [("tiny", 6), ("small", 3), ("large", 3), (None, 1)])
    mixed_df = mix_sources(docs_df, weights_df, budget_share=1.5, max_epochs=2)
    summary_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    capped = [("tiny", 50, 100, 100, 2, 2), ("small", 200, 400, 400, 2, 2)]
    assert_rows_equal(
        summary_df,
        [*capped, ("large", 600, 750, 750, 1, 2), (None, 150, 250, 250, 1, 2)],
    )
    assert explode_epochs(mixed_df).count() == 150
    rerun_df = mix_sources(
        docs_df.repartition(5), weights_df, budget_share=1.5, max_epochs=2
    )
    assert collect_rows(rerun_df) == collect_rows(mixed_df)


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = create_docs_with_source(spark, [(n, "word", "web") for n in range(8000)])
    quality = F.when(F.col("doc_id") < 4000, 4.0).otherwise(1.0)
    mixed_df = mix_sources(
        docs_df, weights(spark, [("web", 1)]), budget_share=0.05, quality=quality
    )
    sampled_ids = [row.doc_id for row in explode_epochs(mixed_df).collect()]
    assert len(sampled_ids) == len(set(sampled_ids)) == 400
    assert 0.73 < sum(doc_id < 4000 for doc_id in sampled_ids) / 400 < 0.86


def test_edge_case_rows(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, None, "wordless"),
        (2, "a b", "unlisted"),
    ]
    weights_df = weights(
        spark, [("odd", 1), ("wordless", 1), ("absent", 5), ("unlisted", None)]
    )
    mixed_rows = mix_sources(
        create_docs_with_source(spark, rows), weights_df, 1.5, 2, quality=F.lit(None)
    ).collect()
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    edge_cases = [row for row in mixed_rows if row.source == "odd"]
    assert (
        abs(sum(row.taken for row in edge_cases) - edge_cases[0].target)
        <= max(row.size for row in edge_cases) / 2
    )
    assert len({row.copies for row in edge_cases if row.doc_id == 905}) == 1
    assert {(row.target, row.copies) for row in mixed_rows if row.source != "odd"} == {
        (0, 0)
    }


def test_empty_input(spark):
    assert_rows_equal(
        mix_sources(
            create_docs_with_source(spark),
            assign_cyclic_weights(create_docs_with_source(spark), [1]),
        ),
        [],
    )
