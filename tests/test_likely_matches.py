"""Test that stored rows are prefiltered to candidate matches for an incoming batch of any size."""

from tests.support import collect_sorted_rows, session_settings
from tillsight.operators import joins


def test_prefilters_stored_rows_when_batch_exceeds_broadcast_limit(spark):
    stored_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    incoming_df = stored_df.filter("key % 25 = 0 OR key IS NULL")
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "20000"}):
        candidate_keys = collect_sorted_rows(
            joins.find_candidate_keys(stored_df, incoming_df, ["key"], 2000)
        )
    assert (
        set(candidate_keys) >= set(collect_sorted_rows(incoming_df))
        and len(candidate_keys) < 2100
    )
