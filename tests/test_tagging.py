"""Labels that exceed the broadcast threshold are still applied to every row without a shuffle."""

from tests.support import assert_same_rows, physical_plan, session_settings
from tillsight.operators import revenue
from tillsight.operators.joins import BROADCAST_LIMIT_SETTING
from tillsight.operators.segments import SEGMENTS


def tag_with_broadcast_threshold(spark, broadcast_bytes: int):
    lines = spark.range(9000).selectExpr(
        "nullif(id % 3010, 7) * 977 AS customer_id", "id"
    )
    segment_expr = f"CASE id WHEN 1 THEN NULL WHEN 2 THEN 'Staff' ELSE array{SEGMENTS}[int(id % 6)] END"
    customers = spark.range(3000).selectExpr(
        "id * 977 AS customer_id", f"{segment_expr} AS segment"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(broadcast_bytes)}):
        tagged_df = revenue.lines_with_segment(lines, customers)
    assert_same_rows(tagged_df, lines.join(customers, "customer_id"))
    return tagged_df


def test_segment_lookup_does_not_shuffle_lines(spark):
    assert "hashpartitioning" not in physical_plan(
        tag_with_broadcast_threshold(spark, 20_000)
    )


def test_saturated_prefilter_does_not_change_segments(spark):
    tag_with_broadcast_threshold(spark, 3000)
