"""Tests that task sizes stay bounded when writing a large history."""

from tests.datasets import make_df, line
from tests.support import session_settings
from tillsight.operators import incremental
from tillsight.session import TASK_ROWS_SETTING


def test_single_month_input_partition_is_split_across_write_tasks(spark, store):
    raw = make_df(spark, [line(quantity=n + 1) for n in range(2000)]).coalesce(1)
    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        stored = incremental.initialize_line_table(store, raw)
    rows_per_file = (
        stored.selectExpr("input_file_name() AS file").toPandas().file.value_counts()
    )
    assert rows_per_file.sum() == 2000 and rows_per_file.max() <= 500
