"""Streaming jobs that track customer features, reactivations and clusters."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import (
    aliased_exprs,
    squared_distance,
    timestamp_literal,
    whole_days,
)
from tillsight.functions.frames import union_by_name
from tillsight.operators import (
    cleaning,
    cluster_models,
    features,
    incremental,
    rfm,
    segments,
)
from tillsight.operators.kmeans import KMeansSettings
from tillsight.plans.analysis import analyze_history
from tillsight.schema import DATA_COLUMNS, Z_COLUMNS
from tillsight.sources import tables
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store
from tillsight.streaming.job import StreamingJob, replay_feed
from tillsight.streaming.sightings import (
    deduplicate_streams,
    union_with_kind,
    line_keys,
)


class CustomerFeatures(StreamingJob):
    """Upserts the totals of the customers in each trigger.

    Recency and segments change for all customers whenever the latest sale time advances, so they
    are derived from the stored totals at read time instead of being rewritten on every trigger.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        sales = cleaning.sales(stream).select("row_seq", *DATA_COLUMNS)
        lines = line_keys(sales, "customer_id", "quantity", "price", "invoice_ts")
        first_seen = deduplicate_streams(line=lines, order=rfm.order_keys(sales))
        # Keep duplicates too: any of them may have the lowest row_seq, which sets the home country.
        return union_by_name(
            first_seen,
            union_with_kind(copy=sales.select("row_seq", "customer_id", "country")),
        )

    def apply(self, changes: DataFrame) -> None:
        # Only first-seen lines have an amount and a timestamp; the other kinds contribute nulls.
        increments = rfm.partial_totals(
            cleaning.with_line_total(changes), frequency="count_if(kind = 'order')"
        )
        increments = materialize(rfm.combine_totals(increments))
        self.store.merge(
            incremental.CUSTOMER_TOTALS_TABLE,
            increments,
            ["customer_id"],
            rfm.combine_totals,
        )

    def result(self) -> DataFrame:
        totals = materialize(self.store.read(incremental.CUSTOMER_TOTALS_TABLE))
        return segments.assign_segments(rfm.rfm_features(totals))


class Reactivations(StreamingJob):
    """Maintains one alert per lapsed customer who has purchased since the last analysis.

    ``lapsed`` holds their ``customer_id``, ``segment`` and last purchase time ``last_ts``.
    """

    def __init__(
        self, store: Store, lapsed: DataFrame, analysed_until: datetime | None
    ):
        super().__init__(store)
        self.lapsed = lapsed
        self.analysed_until = analysed_until

    def changes(self, stream: DataFrame) -> DataFrame:
        # The running minimum also corrects an alert when an earlier purchase arrives late.
        return (
            cleaning.sales(stream)
            .filter(f"invoice_ts > {timestamp_literal(self.analysed_until)}")
            .groupBy("customer_id")
            .agg(*aliased_exprs(returned_at="min(invoice_ts)"))
        )

    def apply(self, changes: DataFrame) -> None:
        alerts = self.lapsed.join(materialize(changes), "customer_id").selectExpr(
            "customer_id",
            "segment",
            "returned_at",
            f"{whole_days('last_ts', 'returned_at')} AS days_away",
        )
        self.store.upsert("reactivations", alerts, ["customer_id"])

    def result(self) -> DataFrame:
        return self.store.read("reactivations")


class ClusterTracking(StreamingJob):
    """Updates the stored centroids with one k-means iteration per trigger.

    Each iteration covers all customers, not only recent buyers: inactive customers' recency also
    changes, and using recent buyers alone would bias every centroid towards low recency. The
    scaling fitted on the history stays fixed, so that coordinates remain comparable over time.
    """

    @classmethod
    def from_history(
        cls, store: Store, raw_lines: DataFrame, centroids: DataFrame
    ) -> "ClusterTracking":
        """Create the job, initializing its state from the history and centroids on the first run."""
        if "scaling" not in store.notes:
            with store.transaction():
                totals = incremental.initialize_customer_tables(store, raw_lines)
                store.notes["scaling"] = asdict(
                    features.fit_scaling(rfm.rfm_features(totals))
                )
                store.replace("first_centres", centroids)
        return cls(store)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, changes: DataFrame) -> None:
        incremental.merge_customers(self.store, changes)
        customers = rfm.rfm_features(
            materialize(self.store.read(incremental.CUSTOMER_TOTALS_TABLE))
        )
        scaling = features.Scaling(**self.store.notes["scaling"])
        points = features.scaled_points(customers, scaling)
        settings = KMeansSettings(max_iterations=1)
        updated_models = cluster_models.map_stored_models(
            self.store.read("centres" if "centres" in self.store else "first_centres"),
            lambda models: cluster_models.refine_models(points, models, settings),
        )
        centroids = updated_models.selectExpr(
            "model_name", "cluster AS cluster_no", *Z_COLUMNS, "customers"
        )
        self.store.replace("centres", centroids)

    def result(self) -> DataFrame:
        """Return each centroid's coordinates, customer count and drift from its initial position."""
        initial_columns = {column: f"first_{column}" for column in Z_COLUMNS}
        initial_centroids = self.store.read("first_centres").withColumnsRenamed(
            initial_columns
        )
        return (
            self.store.read("centres")
            .join(initial_centroids, ["model_name", "cluster_no"])
            .selectExpr(
                "model_name",
                "cluster_no AS cluster",
                *Z_COLUMNS,
                "customers",
                f"sqrt({squared_distance(Z_COLUMNS, initial_columns.values())}) AS drift",
            )
        )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain every customer's RFM features and segment using only the feed."""
    return replay_feed(
        tables.invoice_feed(spark, data_dir), CustomerFeatures(Store(spark, output))
    )


def stream_reactivations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each lapsed customer as soon as the feed shows a new purchase."""
    history = analyze_history(spark, data_dir)
    customers = rfm.rfm_features(
        history.totals, history.latest_purchase, keep=["last_ts"]
    )
    lapsed = segments.assign_segments(customers, history.thresholds).filter(
        f"segment IN {segments.LAPSED_SEGMENTS} AND last_ts IS NOT NULL"
    )
    job = Reactivations(Store(spark, output), lapsed, history.latest_purchase)
    return replay_feed(tables.invoice_feed(spark, data_dir), job)


def stream_cluster_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored cluster centroids from the feed, without refitting."""
    job = ClusterTracking.from_history(
        Store(spark, output),
        tables.invoice_lines(spark, data_dir),
        tables.read_table(spark, data_dir, "cluster_centres"),
    )
    return replay_feed(tables.invoice_feed(spark, data_dir), job)
