"""Detect feature drift between current customers and a model's training data."""

from pyspark.sql import DataFrame

from tillsight.functions.expressions import double, comma_separated, aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.operators.quantiles import compute_order_statistics
from tillsight.schema import MEASURES

# Lower bound on a bin's share, to avoid taking the logarithm of zero for empty bins.
_MIN_BIN_SHARE = 0.0001


def feature_drift(
    baseline: DataFrame, current: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute each measure's population stability index (``psi``) and per-bin ``contribution``.

    Bin edges are the quantiles of ``baseline``, and nulls go in bin 0. As a rule of thumb, a PSI
    above 0.25 means the model should be refitted.
    """

    def quantile_ranks(count: int) -> list[int]:
        return [(i * count - 1) // num_bins for i in range(1, num_bins)]

    _, quantiles = compute_order_statistics(baseline, MEASURES, quantile_ranks)

    def bin_sql(measure: str) -> str:
        edges = sorted(
            {value for (column, _), value in quantiles.items() if column == measure}
        )
        edges_exceeded = "".join(
            f" + int({measure} > {double(edge)})" for edge in edges
        )
        return f"'{measure}', IF({measure} IS NULL, 0, 1{edges_exceeded})"

    def share_sql(period: str) -> str:
        return f"try_divide(customers_{period}, sum(customers_{period}) OVER (PARTITION BY measure))"

    old_share, new_share = (
        f"greatest({column}, {double(_MIN_BIN_SHARE)})" for column in ("old", "new")
    )
    tagged_dfs = baseline.selectExpr("*", "true AS earlier"), current.selectExpr(
        "*", "false AS earlier"
    )
    bin_counts = (
        union_by_name(*tagged_dfs)
        .selectExpr(
            "earlier",
            f"stack(3, {comma_separated(map(bin_sql, MEASURES))}) AS (measure, bin)",
        )
        .groupBy("measure", "bin")
        .agg(
            *aliased_exprs(
                customers_before="count_if(earlier)",
                customers_after="count_if(NOT earlier)",
            )
        )
    )
    return (
        bin_counts.select(
            "*", *aliased_exprs(old=share_sql("before"), new=share_sql("after"))
        )
        .filter("old IS NOT NULL")
        .selectExpr(
            *bin_counts.columns,
            f"({new_share} - {old_share}) * ln({new_share} / {old_share}) AS contribution",
        )
        .selectExpr("*", "sum(contribution) OVER (PARTITION BY measure) AS psi")
    )
