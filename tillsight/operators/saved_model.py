"""A model fitted on one set of customers and persisted for scoring others."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from tillsight.functions.frames import create_small_df
from tillsight.operators import features, kmeans
from tillsight.operators.features import PrincipalComponents, Scaling
from tillsight.operators.labelling import ClusterModel, assign_clusters
from tillsight.operators.segments import Thresholds, assign_segments
from tillsight.storage.store import Store

_TABLE = "model"
_SCHEMA = """
    scaling struct<customers: bigint, means: array<double>, covariance: array<array<double>>>,
    components struct<variances: array<double>, loadings: array<array<double>>>,
    thresholds struct<r50: double, f50: double, f75: double, m50: double, m75: double>,
    centres array<array<double>>
"""


@dataclass(frozen=True)
class CustomerModel:
    """Fitted scaling, principal components, segment thresholds and cluster centres."""

    scaling: Scaling
    components: PrincipalComponents
    thresholds: Thresholds
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        rfm: DataFrame,
        k: int = kmeans.DEFAULT_CLUSTERS,
        settings: kmeans.KMeansSettings = kmeans.KMeansSettings(),
    ) -> "CustomerModel":
        """Fit the scaling, PCA, segment thresholds and ``k`` cluster centres on a feature table."""
        scaling = features.fit_scaling(rfm)
        fits = kmeans.fit_kmeans(features.scaled_points(rfm, scaling), [k], settings)
        centres = fits[0].centres.tolist() if fits else []
        return cls(
            scaling, features.principal_components(scaling), Thresholds.of(rfm), centres
        )

    def score(self, rfm: DataFrame) -> DataFrame:
        """Add z-scores, component scores, segment and cluster in a single pass with no shuffle.

        Customers with null recency get only a segment. A model with no centres assigns no clusters.
        """
        points = features.standardize(
            assign_segments(rfm, self.thresholds), self.scaling
        )
        points = features.project(points, self.components)
        cluster_model = ClusterModel.numbered(_TABLE, self.centres)
        return assign_clusters(points, [cluster_model]).drop("model_name", "k")

    def save(self, store: Store) -> None:
        """Write the model as a single JSON record, overwriting any existing one."""
        model_df = create_small_df(store.spark, [astuple(self)], _SCHEMA)
        store.replace(_TABLE, model_df, format="json")

    @classmethod
    def load(cls, store: Store) -> "CustomerModel":
        """Read a saved model."""
        record = store.read(_TABLE).first()
        return cls(
            Scaling(*record.scaling),
            PrincipalComponents(*record.components),
            Thresholds(*record.thresholds),
            record.centres,
        )
