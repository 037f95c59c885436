"""A checkpointed segment analysis that resumes after the last completed stage."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, rfm, segments
from tillsight.operators.audit import control_totals
from tillsight.sources import tables
from tillsight.storage.store import Store


@dataclass(frozen=True)
class Stage:
    """A checkpointed pipeline stage, built from the persisted output of the previous stage."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    money_column: str


STAGES = (
    Stage("clean", cleaning.clean_lines, "line_total"),
    Stage("rfm", rfm.customer_rfm, "monetary"),
    Stage("segments", segments.assign_segments, "monetary"),
    Stage("summary", segments.summarize_customers, "total_revenue"),
)


def run_stages(store: Store, raw: DataFrame, input_id: str) -> DataFrame:
    """Run pending stages and return each stage's reuse flag, row count and total amount.

    A stage is complete only once its output is fully committed, and only for the input identified
    by ``input_id``. Partial writes from an interrupted run are never read.
    """
    is_same_input = store.notes.get("input_id") == input_id
    num_completed = store.notes["finished_stages"] if is_same_input else 0
    result = raw
    for stage_number, stage in enumerate(STAGES, 1):
        if stage_number > num_completed:
            with store.transaction():
                store.replace(stage.name, stage.build(result))
                store.notes |= {"input_id": input_id, "finished_stages": stage_number}
        result = store.read(stage.name)

    stage_outputs = {stage.name: store.read(stage.name) for stage in STAGES}
    totals = control_totals(
        stage_outputs, {stage.name: stage.money_column for stage in STAGES}
    )
    is_reused = totals["name"].isin([stage.name for stage in STAGES[:num_completed]])
    return totals.select(
        totals["name"].alias("stage"), is_reused.alias("reused"), "row_count", "amount"
    ).fillna({"amount": 0.0})


def staged_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the segment analysis in stored stages, skipping those that an earlier run finished."""
    raw = tables.invoice_lines(spark, data_dir)
    input_id = tables.fingerprint(spark, data_dir, "invoice_lines")
    return run_stages(Store(spark, output), raw, input_id)
