"""The customer analysis pipeline, with each stage computed lazily and cached."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import (
    audit,
    cleaning,
    features,
    model_selection,
    rfm,
    segments,
)
from tillsight.operators.kmeans import KMeansSettings
from tillsight.operators.quantiles import Quantiles, exact_quantiles
from tillsight.operators.saved_model import CustomerModel
from tillsight.schema import MEASURES, PCA_COLUMNS, RFM_COLUMNS
from tillsight.session import shuffles_sized_for
from tillsight.sources import tables
from tillsight.storage.scratch import materialize


@dataclass
class CustomerAnalysis:
    """All stages of the analysis of one table of raw invoice lines.

    The lines are cleaned once: per-customer totals are materialized to scratch storage and feed all
    downstream stages. Set ``reuse_lines`` to also materialize the clean lines when reports will
    read them. Materialize ``raw`` first if it is expensive to compute. With ``all_reports``, the
    totals, the audit and the country and month reports share a single aggregation of the lines.
    """

    raw: DataFrame
    reuse_lines: bool = False
    ks: Sequence[int] = model_selection.DEFAULT_KS
    kmeans: KMeansSettings = KMeansSettings()
    all_reports: bool = False

    @cached_property
    def lines(self) -> DataFrame:
        """The clean invoice lines."""
        lines = cleaning.clean_lines(self.raw)
        return materialize(lines) if self.reuse_lines else lines

    @cached_property
    def activity(self) -> DataFrame | None:
        """Materialized totals by customer, country and month, or None without ``all_reports``."""
        if not self.all_reports:
            return None
        return self._stored_aggregate(rfm.monthly_activity(self.lines))

    @property
    def sales(self) -> DataFrame:
        """Rows of ``country``, ``invoice_ts`` and ``line_total`` for computing monthly totals.

        Uses the pre-aggregated ``activity`` when available.
        """
        if self.activity is None:
            return self.lines
        return self.activity.selectExpr(
            "country", "first_ts AS invoice_ts", "spend AS line_total"
        )

    @cached_property
    def audit(self) -> DataFrame:
        """Counts of the lines dropped by cleaning, and a profile of the remaining lines."""
        return audit.cleaning_audit(self.raw, self.lines, self.activity)

    @cached_property
    def totals(self) -> DataFrame:
        """Exact totals and first and last purchase timestamps per customer."""
        sales = None if self.reuse_lines else cleaning.sales(self.raw)
        return self._stored_aggregate(
            rfm.customer_totals(self.lines, self.activity, sales)
        )

    @cached_property
    def latest_purchase(self) -> datetime | None:
        """The latest purchase timestamp in the clean lines."""
        return rfm.latest_purchase(self.totals)

    @property
    def snapshot(self) -> datetime | None:
        """The reference timestamp for recency."""
        return self.latest_purchase and self.latest_purchase + rfm.SNAPSHOT_OFFSET

    @cached_property
    def rfm(self) -> DataFrame:
        """The customer feature table."""
        return rfm.rfm_features(self.totals, self.latest_purchase)

    @cached_property
    def quartiles(self) -> dict[str, Quantiles]:
        """Exact quartiles of recency, frequency and spend."""
        return exact_quantiles(self.rfm, MEASURES)

    @cached_property
    def thresholds(self) -> segments.Thresholds:
        """The quartiles that the segment rules use."""
        return segments.Thresholds.from_quartiles(self.quartiles)

    @cached_property
    def segments(self) -> DataFrame:
        """The feature table with each customer's segment."""
        return segments.assign_segments(self.rfm, self.thresholds)

    @cached_property
    def summary(self) -> DataFrame:
        """Size, feature means and revenue of each segment."""
        return segments.summarize_customers(self.segments)

    @cached_property
    def scaling(self) -> features.Scaling:
        """Means and covariances of the log-transformed features."""
        return features.fit_scaling(self.rfm)

    @cached_property
    def points(self) -> DataFrame:
        """Customers with non-null recency, with their log-transformed features and z-scores."""
        return features.scaled_points(self.rfm, self.scaling)

    @cached_property
    def components(self) -> features.PrincipalComponents:
        """The principal components of the z-scores."""
        return features.principal_components(self.scaling)

    @cached_property
    def sweep(self) -> list[model_selection.Candidate]:
        """The best k-means fit, with its metrics, for each feasible k."""
        return model_selection.sweep_k(self.points, self.ks, self.kmeans)

    @cached_property
    def model(self) -> CustomerModel:
        """The fitted model, with the centres of the best k, or no centres if no k is feasible."""
        best = model_selection.select_best_candidate(self.sweep)
        centres = best.centres if best else []
        return CustomerModel(self.scaling, self.components, self.thresholds, centres)

    @cached_property
    def customers(self) -> DataFrame:
        """The feature table with cluster, component scores and segment."""
        return self.model.score(self.rfm).select(
            *RFM_COLUMNS, "cluster", *PCA_COLUMNS, "segment"
        )

    def _stored_aggregate(self, aggregate: DataFrame) -> DataFrame:
        with shuffles_sized_for(self.raw.sparkSession, self.raw.count()):
            return materialize(aggregate)


def analyze_history(
    spark: SparkSession, data_dir: str, reuse_lines: bool = False
) -> CustomerAnalysis:
    """Create a ``CustomerAnalysis`` of the ``invoice_lines`` table in ``data_dir``."""
    return CustomerAnalysis(tables.invoice_lines(spark, data_dir), reuse_lines)
