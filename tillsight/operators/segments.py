"""The six named customer segments, and the reports that describe them.

Segments are assigned by quantile rules on recency, frequency and spend, independently of clusters.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillsight.functions.expressions import (
    double,
    cents_to_decimal,
    comma_separated,
    aliased_exprs,
    round_scaled,
)
from tillsight.operators.joins import lookup
from tillsight.operators.quantiles import Quantiles, exact_quantiles, quantiles_by_group
from tillsight.schema import MEASURES
from tillsight.storage.scratch import materialize

CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
PROMISING = "Promising"
AT_RISK = "At-Risk"
HIBERNATING = "Hibernating"
NEEDS_ATTENTION = "Needs Attention"
SEGMENTS = (CHAMPIONS, LOYAL, PROMISING, AT_RISK, HIBERNATING, NEEDS_ATTENTION)
LAPSED_SEGMENTS = (AT_RISK, HIBERNATING, NEEDS_ATTENTION)
# Report label for a customer with no previous segment.
NEW_CUSTOMER = "New"

# The first matching rule determines the segment. The default is NEEDS_ATTENTION.
_RULES = {
    CHAMPIONS: "recency <= r50 AND frequency >= f75 AND monetary >= m75",
    LOYAL: "recency <= r50 AND frequency >= f50",
    PROMISING: "recency <= r50 AND frequency < f50",
    AT_RISK: "recency > r50 AND frequency >= f50 AND monetary >= m50",
    HIBERNATING: "recency > r50 AND frequency < f50",
}
_SEGMENT_CASE_SQL = "CASE {} ELSE '{}' END".format(
    " ".join(f"WHEN {rule} THEN '{segment}'" for segment, rule in _RULES.items()),
    NEEDS_ATTENTION,
)

# The measure and quantile probability that define each threshold in the rules.
_THRESHOLD_QUANTILES = {
    "r50": ("recency", 0.5),
    "f50": ("frequency", 0.5),
    "f75": ("frequency", 0.75),
    "m50": ("monetary", 0.5),
    "m75": ("monetary", 0.75),
}


@dataclass(frozen=True)
class Thresholds:
    """The medians and upper quartiles used as cutoffs in the segment rules."""

    r50: float | None
    f50: float | None
    f75: float | None
    m50: float | None
    m75: float | None

    @classmethod
    def of(cls, rfm: DataFrame) -> "Thresholds":
        """Compute exact thresholds from a feature table."""
        return cls.from_quartiles(exact_quantiles(rfm, MEASURES))

    @classmethod
    def from_quartiles(cls, quartiles: Mapping[str, Quantiles]) -> "Thresholds":
        """Build thresholds from exact or approximate quartiles of the three measures."""
        specs = _THRESHOLD_QUANTILES.items()
        return cls(**{name: quartiles[measure].at[p] for name, (measure, p) in specs})


def with_thresholds(customers: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the five thresholds as constant columns."""
    constants = (
        f"{double(value)} AS {name}" for name, value in asdict(thresholds).items()
    )
    return customers.selectExpr("*", *constants)


def assign_segments(rfm: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Add ``segment`` using ``thresholds``, which default to the exact thresholds of ``rfm``."""
    thresholds = thresholds or Thresholds.of(rfm)
    return with_thresholds(rfm, thresholds).selectExpr(
        *rfm.columns, f"{_SEGMENT_CASE_SQL} AS segment"
    )


def assign_segments_within(rfm: DataFrame, group: str) -> DataFrame:
    """Add ``group_size`` and ``segment``, using exact thresholds computed per group.

    Rows with a null ``group`` form their own group.
    """
    # A struct join key is null-safe: null fields compare as equal, so the null group is kept.
    keyed = rfm.selectExpr("*", f"struct({group}) AS _group")
    thresholds = quantiles_by_group(rfm, [group], _THRESHOLD_QUANTILES)
    thresholds = materialize(thresholds).withColumn("_group", struct(group)).drop(group)
    return lookup(keyed, thresholds, ["_group"]).selectExpr(
        *rfm.columns, "group_size", f"{_SEGMENT_CASE_SQL} AS segment"
    )


def summarize_customers(
    customers: DataFrame, group: str = "segment", within: Sequence[str] = ()
) -> DataFrame:
    """Compute the size, feature means, revenue and shares of each group of customers.

    ``avg_aov`` is the mean of per-customer averages, not revenue divided by orders. Money is
    summed as decimals, so the results do not depend on partitioning.
    """

    def mean_expr(value_expr: str, column: str) -> str:
        return round_scaled(
            f"try_divide(double(sum({value_expr})), count({column}))", 2
        )

    summary = customers.groupBy(*within, group).agg(
        *aliased_exprs(
            customer_count="count(*)",
            avg_recency=mean_expr("recency", "recency"),
            avg_frequency=mean_expr("frequency", "frequency"),
            avg_monetary=mean_expr(cents_to_decimal("monetary"), "monetary"),
            total_revenue=round_scaled(f"sum({cents_to_decimal('monetary')})", 2),
            avg_aov=mean_expr(cents_to_decimal("aov"), "aov"),
        )
    )
    return with_shares(summary, within)


def with_shares(summary: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add each summary row's percentage of revenue and of customers.

    The window is small: it covers one row per segment or cluster, not one per customer.
    """
    window = f"OVER (PARTITION BY {comma_separated(within)})" if within else "OVER ()"

    def percent_expr(numerator: str, summand: str) -> str:
        return round_scaled(
            f"try_divide({numerator}, double(sum({summand}) {window})) * 100", 1
        )

    return summary.select(
        "*",
        *aliased_exprs(
            revenue_share=percent_expr(
                "total_revenue", cents_to_decimal("total_revenue")
            ),
            customer_share=percent_expr("customer_count", "customer_count"),
        ),
    )


def quartile_scores(rfm: DataFrame, quartiles: Mapping[str, Quantiles]) -> DataFrame:
    """Score each measure from 1 to 4 (best), adding one point for each quartile cutoff met."""

    def score_expr(measure: str, operator: str) -> str:
        cutoffs = quartiles[measure].at.values()
        return "1 + " + " + ".join(
            f"int({measure} {operator} {double(q)})" for q in cutoffs
        )

    scores = aliased_exprs(
        r_score=score_expr("recency", "<="),
        f_score=score_expr("frequency", ">="),
        m_score=score_expr("monetary", ">="),
    )
    rfm_code = "string(r_score * 100 + f_score * 10 + m_score) AS rfm_code"
    return rfm.select("customer_id", *scores).selectExpr("*", rfm_code)


def champion_gap(customers: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute the additional orders and spend each loyal customer needs to become a Champion."""
    return customers.filter(f"segment = '{LOYAL}'").selectExpr(
        "customer_id",
        "frequency",
        "monetary",
        f"greatest(ceil({double(thresholds.f75)} - frequency), 0) AS orders_needed",
        f"greatest({double(thresholds.m75)} - monetary, 0D) AS spend_needed",
    )
