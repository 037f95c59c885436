"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
import re

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql
from tillsight.llm import decontamination, jobs
from tillsight.llm.decontamination import with_contamination


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def assert_all_windows_found(actual_rows, benchmark) -> None:
    items_by_ngram = {}
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for row in actual_rows:
        words = split_words(row.text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids.update(
                        str(item_id) for item_id in items_by_ngram[ngram] - {None}
                    )
        assert (row.hit_words, row["items"]) == (
            sorted(hit_positions),
            sorted(item_ids),
        )
        assert row.contaminated == bool(hit_positions)


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, medium_dir), expected)


@pytest.mark.parametrize("lengths", [(10, 11, 30), (1, 2, 4, 5, 6, 9, 10, 14)])
def test_finds_all_matches_with_hash_ties_from_small_vocabulary(
    spark, monkeypatch, lengths
):
    monkeypatch.setattr(decontamination, "_BLOCK_WORDS", 32)
    rng = random.Random(5)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é", "É"], [30, 15, 1, 1], k=n_words))

    benchmark = list(
        enumerate([*map(make_random_text, lengths * 2), "a " * 12, "a b " * 6])
    )
    documents = texts(spark, [(n, make_random_text(n)) for n in range(150)])
    actual_rows = with_contamination(
        documents, texts(spark, benchmark, "item_id")
    ).collect()
    assert sum(row.contaminated for row in actual_rows) > 50
    assert_all_windows_found(actual_rows, benchmark)


def test_handles_edge_case_rows_without_broadcast_joins(spark, no_broadcasts):
    suffix = " ".join(prose(5, 60_000).split()[-10:])
    benchmark = [
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (None, prose(6)),
        (3, None),
        (4, "?!"),
    ]
    benchmark += [(5, prose(4)), (6, prose(8))]
    documents = with_conflicting_columns(
        texts(spark, make_edge_case_rows()), "items", "contaminated"
    )
    result = with_contamination(
        documents, with_conflicting_columns(texts(spark, benchmark, "item_id"))
    )
    assert len(rows := result.collect()) == len(make_edge_case_rows())
    assert_all_windows_found(rows, benchmark)
    assert_conflicting_columns_preserved(result)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, prose(1))]
    assert with_contamination(texts(spark, []), texts(spark, rows, "item_id")).isEmpty()
    result = with_contamination(texts(spark, rows), texts(spark, [], "item_id"))
    assert not result.first().contaminated
