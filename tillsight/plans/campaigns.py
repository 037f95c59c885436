"""Jobs that A/B test incentives and purge inactive customers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import double, aliased_exprs, timestamp_literal
from tillsight.operators import cleaning, experiments, segments
from tillsight.operators.joins import lookup
from tillsight.plans.analysis import analyze_history
from tillsight.sources import tables
from tillsight.storage.store import Store, job_store

INCENTIVES = ("discount", "free_shipping")
LINES = "clean_lines"
SEGMENTS = "segments"
SUPPRESSED = "suppression_list"

_log = logging.getLogger(__name__)


def incentive_ab_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the Needs Attention segment into two incentive arms, and compare their spend.

    The assignment is persisted once, before any outcome is read. Reruns only recompute the results.
    """
    with job_store(spark, output) as store:
        if "assignment" not in store.reserved_for("incentive_ab_test"):
            analysis = analyze_history(spark, data_dir)
            eligible = analysis.segments.filter(
                f"segment = '{segments.NEEDS_ATTENTION}'"
            )
            with store.transaction():
                store.replace(
                    "assignment", experiments.assign_arms(eligible, INCENTIVES)
                )
                store.notes["start"] = timestamp_literal(analysis.latest_purchase)

        is_after_start = f"invoice_ts IS NOT NULL AND (invoice_ts <= {store.notes['start']}) IS NOT TRUE"
        lines = cleaning.clean_lines(tables.invoice_feed(spark, data_dir)).filter(
            is_after_start
        )
        outcomes = experiments.with_spend(store.read("assignment"), lines)
        with store.transaction():
            outcomes = store.replace("outcomes", outcomes)
            results = store.replace("arm_results", experiments.arm_results(outcomes))
    difference, std_error = map(
        double, experiments.estimate_treatment_effect(results, INCENTIVES)
    )
    return outcomes.select(
        "*", *aliased_exprs(difference=difference, standard_error=std_error)
    )


def purge_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retention_days: int = 365,
) -> DataFrame:
    """Delete customers inactive for over ``retention_days`` days, and resegment the rest."""
    with job_store(spark, output) as store:
        if SEGMENTS not in store.reserved_for("purge_inactive_customers"):
            analysis = analyze_history(spark, data_dir)
            with store.transaction():
                analysis.lines = store.replace(LINES, analysis.lines)
                store.replace(SEGMENTS, analysis.segments)
        for folder in purge(store, retention_days):
            _log.warning(
                "%s is from an earlier run and may hold purged customers", folder
            )
    counts = (
        store.read(LINES)
        .groupBy("customer_id")
        .agg(*aliased_exprs(stored_lines="count(*)"))
    )
    return (
        store.read(SEGMENTS)
        .join(counts, "customer_id", "full")
        .fillna({"stored_lines": 0})
    )


def purge(store: Store, retention_days: int) -> list[str]:
    """Move customers inactive for over ``retention_days`` days to the suppression list.

    The list and the lines and segments tables are updated in one transaction. Superseded table
    versions are then deleted if this run wrote them. The library never deletes another run's
    output, so any such paths are returned for their owner to delete.
    """
    customers = store.read(SEGMENTS)
    is_inactive = f"recency > {int(retention_days)}"
    inactive = customers.filter(is_inactive).select("customer_id")
    if SUPPRESSED not in store or not inactive.isEmpty():
        with store.transaction():
            inactive = store.append(SUPPRESSED, inactive)
            lines = store.read(LINES)
            store.replace(
                LINES,
                lookup(lines, inactive, ["customer_id"], "left_anti")[lines.columns],
            )
            remaining = customers.filter(f"({is_inactive}) IS NOT TRUE").drop("segment")
            store.replace(SEGMENTS, segments.assign_segments(remaining))
    superseded = [*store.superseded(LINES), *store.superseded(SEGMENTS)]
    return [
        store.folder / folder
        for folder in superseded
        if not store.folder.release(folder)
    ]
