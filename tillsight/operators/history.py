"""Segment history: month-end snapshots, transitions, spells (SCD Type 2) and a forecast.

Customer windows run over monthly rows, so partition size is bounded by the number of months rather
than by the customer's purchase volume.
"""

import numpy as np
from pyspark.sql import DataFrame

from tillsight.functions.expressions import (
    calendar_day,
    comma_separated,
    month_start,
    aliased_exprs,
    round_scaled,
    whole_days,
)
from tillsight.functions.frames import create_small_df, union_by_name
from tillsight.operators.segments import NEW_CUSTOMER, SEGMENTS, assign_segments_within
from tillsight.schema import MEASURES
from tillsight.storage.scratch import materialize

IS_OPEN_SPELL = "valid_to IS NULL"

_CUSTOMER_MONTH_WINDOW = "OVER (PARTITION BY customer_id ORDER BY month)"


def segment_history(lines: DataFrame) -> DataFrame:
    """Compute each customer's features and segment as of the end of every month with sales.

    Each snapshot uses only the lines dated up to that month's end, and that month's thresholds.
    """
    cumulative_totals = materialize(
        _cumulative_customer_totals(lines.filter("invoice_ts IS NOT NULL"))
    )
    months = sorted(
        row.month for row in cumulative_totals.select("month").distinct().collect()
    )
    month_dates = (
        f"CAST(array({comma_separated(map(calendar_day, months))}) AS ARRAY<DATE>)"
    )
    month_labels = f"CAST(array({comma_separated(repr(str(day)[:-3]) for day in months)}) AS ARRAY<STRING>)"
    # Forward-fill each customer's totals from one purchase month until the next.
    start_index = f"array_position({month_dates}, month) - 1"
    end_index = (
        f"coalesce(array_position({month_dates}, next_month) - 1, {len(months)}) - 1"
    )
    snapshot_ts = f"CAST(add_months(get({month_dates}, month_no), 1) AS TIMESTAMP_NTZ)"
    features = cumulative_totals.selectExpr(
        "*", f"explode(sequence(int({start_index}), int({end_index}))) AS month_no"
    ).selectExpr("*", f"{whole_days('last_ts', snapshot_ts)} AS recency")
    return assign_segments_within(features, "month_no").selectExpr(
        f"get({month_labels}, month_no) AS month", "customer_id", *MEASURES, "segment"
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Count customers per month and segment transition, including self-transitions."""
    return (
        _segment_transitions(history)
        .groupBy("month", "from_segment", "to_segment")
        .agg(*aliased_exprs(customers="count(*)"))
        .selectExpr(
            "*",
            "customers / sum(customers) OVER (PARTITION BY month, from_segment) AS share",
        )
    )


def segment_spells(history: DataFrame) -> DataFrame:
    """Return one row per continuous period in a segment; ``valid_to`` is exclusive, null if open."""
    return (
        history.selectExpr(
            "*",
            f"segment <=> lag(segment) {_CUSTOMER_MONTH_WINDOW} AS stayed",
            "count(*) OVER (PARTITION BY customer_id ORDER BY month DESC) AS months_left",
        )
        .filter("NOT stayed")
        .selectExpr(
            "customer_id",
            "month AS valid_from",
            f"lead(month) {_CUSTOMER_MONTH_WINDOW} AS valid_to",
            "segment",
            f"int(months_left - lead(months_left, 1, 0) {_CUSTOMER_MONTH_WINDOW}) AS months",
        )
    )


def advance_spells(open_spells: DataFrame, monthly_snapshot: DataFrame) -> DataFrame:
    """Apply the next monthly snapshot to the open spells as an SCD Type 2 update.

    An unchanged segment extends the customer's spell. A changed segment closes it and opens a
    new one. New customers get their first spell.
    """
    current_segments = monthly_snapshot.selectExpr(
        "customer_id", "month", "segment AS current"
    )

    def build_spell_sql(
        valid_from: str, valid_to: str, segment: str, months: str
    ) -> str:
        return f"""named_struct('valid_from', {valid_from}, 'valid_to', string({valid_to}),
                                'segment', {segment}, 'months', {months})"""

    opened = build_spell_sql("month", "NULL", "current", "1")
    closed = build_spell_sql("valid_from", "month", "segment", "months")
    extended = build_spell_sql("valid_from", "NULL", "segment", "months + 1")
    unchanged = build_spell_sql("valid_from", "NULL", "segment", "months")
    return current_segments.join(open_spells, "customer_id", "full").selectExpr(
        "customer_id",
        f"""inline(CASE
            WHEN segment IS NULL THEN array({opened})
            WHEN current IS NULL THEN array({unchanged})
            WHEN segment = current THEN array({extended})
            ELSE array({closed}, {opened})
        END)""",
    )


def forecast_segment_mix(migration: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Forecast customer counts per segment from historical transition probabilities.

    ``migration`` has at most 42 rows per month, so the Markov chain is computed on the driver.
    """
    transitions = migration.collect()
    last_month = max((row.month for row in transitions), default=None)
    transition_counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    segment_counts = np.zeros(len(SEGMENTS))
    for row in transitions:
        to_index = SEGMENTS.index(row.to_segment)
        if row.from_segment != NEW_CUSTOMER:
            transition_counts[
                SEGMENTS.index(row.from_segment), to_index
            ] += row.customers
        if row.month == last_month:
            segment_counts[to_index] += row.customers
    # Treat segments with no observed outgoing or self-transitions as absorbing states.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for step in range(months_ahead + 1):
        rows += [
            (step, segment, expected)
            for segment, expected in zip(SEGMENTS, segment_counts.tolist())
        ]
        segment_counts = segment_counts @ transition_matrix
    schema = "months_ahead int, segment string, expected_customers double"
    return create_small_df(migration.sparkSession, rows, schema)


def _cumulative_customer_totals(lines: DataFrame) -> DataFrame:
    """Compute each customer's cumulative totals for every month in which they made a purchase."""
    monthly_sales = lines.groupBy(
        "customer_id", *aliased_exprs(month=month_start("invoice_ts"))
    ).agg(*aliased_exprs(spend="sum(line_total)", last_ts="max(invoice_ts)"))
    # An invoice whose lines span several months is counted in the earliest one.
    invoice_months = lines.groupBy("customer_id", "invoice").agg(
        *aliased_exprs(month=month_start("min(invoice_ts)"))
    )
    return (
        union_by_name(monthly_sales, invoice_months)
        .groupBy("customer_id", "month")
        .agg(
            *aliased_exprs(
                orders="count(invoice)", spend="sum(spend)", last_ts="max(last_ts)"
            )
        )
        .selectExpr(
            "customer_id",
            "month",
            f"lead(month) {_CUSTOMER_MONTH_WINDOW} AS next_month",
            "last_ts",
            f"sum(orders) {_CUSTOMER_MONTH_WINDOW} AS frequency",
            f"{round_scaled(f'sum(spend) {_CUSTOMER_MONTH_WINDOW}', 2)} AS monetary",
        )
    )


def _segment_transitions(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "month",
        f"lag(segment, 1, '{NEW_CUSTOMER}') {_CUSTOMER_MONTH_WINDOW} AS from_segment",
        "segment AS to_segment",
    )
