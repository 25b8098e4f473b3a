"""Test that duplicate lines are kept only in the first document that contains them."""

import pytest

from freshjoin.llm.line_dedup import build_keep_bitmaps, remove_repeated_lines
from freshjoin.sources.scratch import get_shared_folder
from tests.helpers import assert_rows_equal, list_parquet_files, get_executed_plan
from tests.llm.corpus import documents, make_edge_case_rows, rank

DUPLICATE_LINE = "a line that repeats"


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_dedup_keys_ignore_ascii_case_and_padding_and_require_ten_code_points(spark):
    rows = [
        (1, "Ten chars!\nTen chars!\nnine éééé\nÉcole du soir"),
        (2, " \tTEN CHARS!\r\nnine éééé\nécole du soir\n"),
        (3, "ten chars!"),
    ]
    expected = [
        (1, 4, 0, rows[0][1]),
        (2, 4, 1, "nine éééé\nécole du soir\n"),
        (3, 1, 1, ""),
    ]
    assert_rows_equal(remove_repeated_lines(documents(spark, rows)), expected)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [
        DUPLICATE_LINE if n in (0, 63, 64, 700) else f"own line number {n}"
        for n in range(1000)
    ]
    rows = [(1, DUPLICATE_LINE), (2, "\n".join(lines))]
    (bitmap,) = build_keep_bitmaps(documents(spark, rows)).collect()
    assert bitmap.keep_bitmap == [(0, 2**63 - 2), (0, ~1), (8, ~(1 << 60))]
    assert_rows_equal(remove_repeated_lines(documents(spark, rows)), brute_force(rows))


@pytest.mark.usefixtures("many_partitions")
def test_handles_skewed_line_distribution(spark):
    rows = [
        (n, f"{DUPLICATE_LINE}\nshared by a pair {n // 2}\nown line number {n}")
        for n in range(2000)
    ]
    assert_rows_equal(remove_repeated_lines(documents(spark, rows)), brute_force(rows))


@pytest.mark.usefixtures("any_batch_size")
def test_bitmap_join_avoids_sort_and_broadcast(spark):
    rows = [(n, f"shared by a pair {n // 2}\nown line number {n}") for n in range(50)]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert_rows_equal(deduped_df, brute_force(rows))
    assert "Sort" not in get_executed_plan(deduped_df)
    assert "Broadcast" not in get_executed_plan(deduped_df)


def test_shared_folder_retains_only_compressed_bitmaps(spark):
    shared_folder = get_shared_folder(spark)
    files_before = list_parquet_files(shared_folder)
    rows = [(1, DUPLICATE_LINE), (2, DUPLICATE_LINE)]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    stored_columns = {
        tuple((shared_folder / name).read().columns)
        for name in list_parquet_files(shared_folder) - files_before
    }
    assert stored_columns == {("doc_id", "variant", "keep_bitmap")}
    assert_rows_equal(deduped_df, brute_force(rows))


def test_edge_case_rows(spark):
    assert_rows_equal(
        remove_repeated_lines(documents(spark, make_edge_case_rows())),
        brute_force(make_edge_case_rows()),
    )


def test_empty_input(spark):
    assert_rows_equal(remove_repeated_lines(documents(spark)), [])
