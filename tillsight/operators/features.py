"""Feature engineering: log transformation, standardisation and PCA.

Customers without a dated purchase have null recency and are excluded from scaling and modelling.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import (
    double,
    cents_to_decimal,
    comma_separated,
    aliased_exprs,
)
from tillsight.functions.frames import create_small_df
from tillsight.schema import LOG_COLUMNS, MEASURES, PCA_COLUMNS, Z_COLUMNS

_HAS_FEATURES = "recency IS NOT NULL"

# Loading magnitudes within this tolerance are treated as tied when choosing a component's sign.
_LOADING_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Scaling:
    """Means and covariances of the log-transformed features; ``customers`` is the sample size."""

    customers: int
    means: list[float]
    # Population covariance matrix. Entries for a constant feature are exactly zero.
    covariance: list[list[float]]

    @property
    def deviations(self) -> list[float]:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance)).tolist()

    @property
    def divisors(self) -> list[float]:
        """Scaling divisor for each feature: its standard deviation, or 1 if it is constant."""
        return [stddev or 1.0 for stddev in self.deviations]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per measure with its log-scale mean and standard deviation."""
        rows = zip(MEASURES, self.means, self.deviations)
        return create_small_df(
            spark, rows, "measure string, mean double, deviation double"
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components by descending variance; ``loadings`` has one unit vector for each."""

    variances: list[float]
    loadings: list[list[float]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance and loadings; empty if total variance is 0."""
        total_variance = sum(self.variances)
        rows = [
            (
                component,
                variance / total_variance,
                round(variance / total_variance * 100, 1),
                *loadings,
            )
            for component, (variance, loadings) in enumerate(
                zip(self.variances, self.loadings), 1
            )
            if total_variance > 0
        ]
        columns = [
            "explained_ratio",
            "explained_pct",
            *(f"loading_{name}" for name in MEASURES),
        ]
        schema = comma_separated(
            ["component int", *(f"{column} double" for column in columns)]
        )
        return create_small_df(spark, rows, schema)


def with_log_features(rfm: DataFrame) -> DataFrame:
    """Add ``ln(1 + x)`` of each measure to reduce right skew."""
    log_exprs = {
        column: f"IF({_HAS_FEATURES}, log1p({measure}), NULL)"
        for column, measure in zip(LOG_COLUMNS, MEASURES)
    }
    return rfm.select("*", *aliased_exprs(**log_exprs))


def fit_scaling(rfm: DataFrame) -> Scaling:
    """Compute the log features' means and covariances in one pass, for both scaling and PCA."""
    pairs = list(combinations_with_replacement(range(len(LOG_COLUMNS)), 2))
    customer_count, means, min_values, max_values, covariances = (
        with_log_features(rfm.filter(_HAS_FEATURES))
        .selectExpr(
            "count(*)",
            *(
                f"array({comma_separated(f'{f}({c})' for c in LOG_COLUMNS)})"
                for f in ("avg", "min", "max")
            ),
            f"array({comma_separated(f'covar_pop({LOG_COLUMNS[i]}, {LOG_COLUMNS[j]})' for i, j in pairs)})",
        )
        .first()
    )
    # Detect constant features so their rounding noise is not scaled up to unit variance.
    has_variance = [low != high for low, high in zip(min_values, max_values)]
    means = [
        mean if varies else low or 0.0
        for mean, low, varies in zip(means, min_values, has_variance)
    ]
    covariance = np.zeros((len(LOG_COLUMNS), len(LOG_COLUMNS)))
    for (i, j), value in zip(pairs, covariances):
        if has_variance[i] and has_variance[j]:
            covariance[i, j] = covariance[j, i] = value
    return Scaling(customer_count, means, covariance.tolist())


def standardize(rfm: DataFrame, scaling: Scaling) -> DataFrame:
    """Add the log features and their z-scores; all are null for customers with null recency."""
    z_score_exprs = {
        z: f"({log} - {double(mean)}) / {double(divisor)}"
        for z, log, mean, divisor in zip(
            Z_COLUMNS, LOG_COLUMNS, scaling.means, scaling.divisors
        )
    }
    return with_log_features(rfm).select("*", *aliased_exprs(**z_score_exprs))


def scaled_points(rfm: DataFrame, scaling: Scaling) -> DataFrame:
    """Return the customers eligible for modelling, with their log features and z-scores."""
    return standardize(rfm.filter(_HAS_FEATURES), scaling)


def principal_components(scaling: Scaling) -> PrincipalComponents:
    """Fit PCA on the z-score covariance, making each component's largest loading positive."""
    correlation = np.array(scaling.covariance) / np.outer(
        scaling.divisors, scaling.divisors
    )
    variances, eigenvectors = np.linalg.eigh(correlation)
    loadings = []
    for vector in eigenvectors.T[::-1]:
        magnitudes = np.abs(vector)
        dominant_loading = vector[
            np.argmax(magnitudes >= magnitudes.max() - _LOADING_TIE_TOLERANCE)
        ]
        loadings.append((vector * np.sign(dominant_loading) + 0.0).tolist())
    return PrincipalComponents(np.maximum(variances[::-1], 0.0).tolist(), loadings)


def project(points: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Add each point's scores on the three principal components."""
    score_exprs = {
        column: " + ".join(
            f"{z} * {double(loading)}" for z, loading in zip(Z_COLUMNS, loadings)
        )
        for column, loadings in zip(PCA_COLUMNS, components.loadings)
    }
    return points.select("*", *aliased_exprs(**score_exprs))


def density_grid(customers: DataFrame, cell_size: float = 0.25) -> DataFrame:
    """Aggregate customer count and revenue by segment and square cell of the 2D PCA projection."""
    cell_columns = aliased_exprs(
        cell_x=f"int(floor(pca1 / {double(cell_size)}))",
        cell_y=f"int(floor(pca2 / {double(cell_size)}))",
    )
    aggregates = aliased_exprs(
        customers="count(*)", revenue=f"double(sum({cents_to_decimal('monetary')}))"
    )
    return (
        customers.filter(_HAS_FEATURES)
        .groupBy("segment", *cell_columns)
        .agg(*aggregates)
    )
