"""Test the corpus pipeline end to end, applying each stage to the previous stage's full output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from freshjoin.sources.scratch import snapshot
from tests.helpers import create_arrow_table, create_df, collect_rows
from tests.llm.corpus import (
    generate_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

DOC_SCHEMA = "doc_id bigint, text string, source string"
CLEAN, JUNK = range(60), range(100, 130)
NEAR_COPY, EXACT_COPY, LEAK = 200, 201, 202


def make_labelled_rows():
    # The low-quality rows are synthetic text, deliberately corrupted for the test.
    low_quality_rows = [(n, "!! ".join(generate_words(n, 80)).upper()) for n in JUNK]
    return [(n, prose(n, 120)) for n in CLEAN] + low_quality_rows


def write_auxiliary_tables(folder, labelled_rows):
    tables = {
        "documents": create_arrow_table("doc_id bigint, text string", labelled_rows),
        "labels": create_arrow_table(
            "doc_id long, quality int", [(n, int(n < 100)) for n, _ in labelled_rows]
        ),
        "benchmark": create_arrow_table(
            "item_id bigint, text string", [(1, prose("item", 20))]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    return write_auxiliary_tables(
        tmp_path_factory.mktemp("corpus"), make_labelled_rows()
    )


def run_stages(spark, docs_df, data_dir):
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = snapshot(stage(spark, docs_df, data_dir))
    return results


@pytest.fixture(scope="module")
def results(spark, side_tables):
    rows = [
        *make_labelled_rows(),
        (NEAR_COPY, prose(1, 119)),
        (EXACT_COPY, prose(2, 120)),
    ]
    rows += [(LEAK, f"{prose(LEAK, 100)} {prose('item', 20)}"), *make_edge_case_rows()]
    rows_with_source = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    return run_stages(
        spark,
        with_conflicting_columns(create_df(spark, DOC_SCHEMA, rows_with_source)),
        side_tables,
    )


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_classifier_drops_low_quality_text_and_keeps_prose(results):
    retained_ids = set(ids(results["quality"]))
    assert retained_ids.isdisjoint(JUNK)
    assert retained_ids >= {
        *CLEAN,
        NEAR_COPY,
        EXACT_COPY,
        LEAK,
        903,
        904,
        905,
        906,
        907,
        None,
    }


def test_deduplication_keeps_one_row_per_group(results):
    before = ids(results["quality"])
    after = ids(results["near_duplicates"])
    assert after == Counter(set(before) - {NEAR_COPY, EXACT_COPY, 904, 907, None})


def test_decontamination_removes_only_contaminated_document(results):
    assert ids(results["near_duplicates"]) - ids(results["decontamination"]) == {
        LEAK: 1
    }


def test_mixing_upsamples_documents_and_every_copy_is_stored(results):
    copy_counts = ids(results["mixing"])
    assert set(copy_counts) <= set(ids(results["decontamination"]))
    assert max(copy_counts.values()) == 2
    assert ids(results["token_ids"]) == copy_counts
    index = results["token_ids"].orderBy("start").collect()
    assert [row.start for row in index] == [
        0,
        *(row.start + row.n_tokens for row in index[:-1]),
    ]


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_values(results, stage):
    assert results[stage].dtypes == results["input"].dtypes
    assert set(collect_rows(results[stage])) <= set(collect_rows(results["input"]))


@pytest.mark.parametrize("stage", ["near_duplicates", "decontamination"])
def test_stage_keeps_null_and_blank_texts(spark, side_tables, stage):
    docs_df = create_df(
        spark,
        DOC_SCHEMA,
        [(1, None, None), (2, "", "a"), (3, " ", "a"), (None, None, "a")],
    )
    assert collect_rows(
        dict(corpus_pipeline.STAGES)[stage](spark, docs_df, side_tables)
    ) == collect_rows(docs_df)


def test_quality_stage_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    docs_df = create_df(spark, DOC_SCHEMA, [(1, "any text", "a"), (None, None, None)])
    stage = dict(corpus_pipeline.STAGES)["quality"]
    assert collect_rows(
        stage(spark, docs_df, write_auxiliary_tables(tmp_path, []))
    ) == collect_rows(docs_df)


def test_all_stages_handle_empty_input(spark, side_tables):
    results = run_stages(spark, create_df(spark, DOC_SCHEMA), side_tables)
    assert all(df.isEmpty() for df in results.values())
