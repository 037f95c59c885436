"""Jobs that track customers' segments from month to month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import history
from tillsight.operators.cleaning import clean_lines
from tillsight.sources import tables
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store

HISTORY_TABLE = "segment_history"
SPELLS_TABLE = "segment_spells"
_SPELLS_LAST_MONTH_KEY = "spells_through_month"


def segment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill every customer's month-end features and segment, partitioned by month."""
    snapshots = _build_segment_history(spark, data_dir)
    return Store(spark, output).replace(
        HISTORY_TABLE, snapshots, partition_by=["month"]
    )


def replace_history_month(store: Store, lines: DataFrame, month: date) -> None:
    """Recompute one month from corrected clean lines, and overwrite only that month's rows."""
    month_filter = f"month = '{month:%Y-%m}'"
    snapshot_ts = f"CAST(date_add(last_day(DATE '{month}'), 1) AS TIMESTAMP_NTZ)"
    recomputed = history.segment_history(
        lines.filter(f"invoice_ts < {snapshot_ts}")
    ).filter(month_filter)
    store.replace_where(HISTORY_TABLE, recomputed, month_filter)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between segments."""
    return history.segment_migration(_build_segment_history(spark, data_dir))


def segment_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the segment distribution of current customers over the next twelve months."""
    return history.forecast_segment_mix(segment_migration(spark, data_dir))


def segment_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of segment spells: backfill it, then merge in the last month.

    A spell is a continuous period that a customer spends in one segment.
    """
    snapshots = materialize(
        _build_segment_history(spark, data_dir).select(
            "month", "customer_id", "segment"
        )
    )
    last_month = snapshots.selectExpr("coalesce(max(month), '')").first()[0]
    store = Store(spark, output)
    backfill_spells(store, snapshots, before=last_month)
    merge_month_into_spells(store, snapshots, last_month)
    return store.read(SPELLS_TABLE)


def backfill_spells(store: Store, snapshots: DataFrame, before: str) -> None:
    """Rebuild the spells table from the monthly snapshots earlier than ``before``."""
    earlier = snapshots.filter(snapshots.month < before)
    with store.transaction():
        store.replace(SPELLS_TABLE, history.segment_spells(earlier))
        store.notes[_SPELLS_LAST_MONTH_KEY] = earlier.selectExpr(
            "coalesce(max(month), '')"
        ).first()[0]


def merge_month_into_spells(store: Store, snapshots: DataFrame, month: str) -> None:
    """Close, extend and open spells for the next month. Already closed spells are not rewritten.

    Idempotent: merging a month that is already covered is a no-op.
    """
    if month <= store.notes[_SPELLS_LAST_MONTH_KEY]:
        return
    open_spells = store.read(SPELLS_TABLE).filter(history.IS_OPEN_SPELL)
    updated_spells = history.advance_spells(
        open_spells, snapshots.filter(snapshots.month == month)
    )
    with store.transaction():
        store.replace_where(SPELLS_TABLE, updated_spells, history.IS_OPEN_SPELL)
        store.notes[_SPELLS_LAST_MONTH_KEY] = month


def _build_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.segment_history(clean_lines(tables.invoice_lines(spark, data_dir)))
