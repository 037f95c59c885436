"""Tests that only candidate duplicates are shuffled when the input is too large for one task."""

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_query,
    physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tillsight.operators import cleaning
from tillsight.operators.joins import BROADCAST_LIMIT_SETTING
from tillsight.operators.repeats import split_off_singles
from tillsight.session import TASK_ROWS_SETTING
from tillsight.sources import tables


@pytest.mark.parametrize("screen_bytes", ["1000000", "0"], ids=["roomy", "overfull"])
def test_large_inputs_are_cleaned_without_full_shuffle(spark, odd_dir, screen_bytes):
    with session_settings(
        spark, {TASK_ROWS_SETTING: "200", BROADCAST_LIMIT_SETTING: screen_bytes}
    ):
        lines = cleaning.clean_lines(tables.invoice_lines(spark, odd_dir))
    assert "hashpartitioning" not in physical_plan(lines)
    assert_same_rows(lines, run_reference_query(odd_dir, "clean_transactions"))


@pytest.mark.parametrize(
    "copied", ["NULL", "id DIV 2"], ids=["one value", "many values"]
)
def test_duplicates_are_never_classified_as_unique(spark, copied):
    df = spark.range(20_000).selectExpr(f"IF(id < 16000, {copied}, id) AS key", "id")
    with session_settings(spark, {TASK_ROWS_SETTING: "5000"}):
        unique_rows, candidates = (
            collect_sorted_rows(part, "id") for part in split_off_singles(df, ["key"])
        )
    assert sorted(unique_rows + candidates) == collect_sorted_rows(df, "id")
    assert min(unique_rows) >= (16_000,) and len(unique_rows) > 3980
