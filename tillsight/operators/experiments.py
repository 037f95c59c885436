"""A/B testing: randomly assign customers to two arms and compare their subsequent spend."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.functions.expressions import aliased_exprs, quoted
from tillsight.operators.ranking import running_totals


def assign_arms(
    customers: DataFrame, arms: tuple[str, str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign customers alternately to the two arms, in a reproducible random order."""
    random_key = expr(
        f"struct({KeyedRandom(('customer_id',), seed).bits('arm')}, customer_id)"
    )
    numbered = running_totals(customers.select("customer_id"), random_key, rows="1L")
    arm_a, arm_b = map(quoted, arms)
    return numbered.selectExpr(
        "customer_id", f"IF(running_rows % 2 = 1, {arm_a}, {arm_b}) AS arm"
    )


def with_spend(assignments: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each assigned customer's total ``spend`` from the cleaned lines, defaulting to 0."""
    customer_spend = lines.groupBy("customer_id").agg(
        *aliased_exprs(spend="double(sum(line_total))")
    )
    return assignments.join(customer_spend, "customer_id", "left").fillna(
        {"spend": 0.0}
    )


def arm_results(outcomes: DataFrame) -> DataFrame:
    """Compute customer and buyer counts and the mean and sample variance of spend per arm."""
    return outcomes.groupBy("arm").agg(
        *aliased_exprs(
            customers="count(*)",
            buyers="count_if(spend > 0)",
            mean_spend="avg(spend)",
            variance="var_samp(spend)",
        )
    )


def estimate_treatment_effect(
    results: DataFrame, arms: tuple[str, str]
) -> tuple[float | None, float | None]:
    """Return the difference in mean spend (first arm minus second) and its Welch standard error.

    Returns ``(None, None)`` unless both arms have at least two customers.
    """
    stats_by_arm = {row.arm: row for row in results.filter("customers >= 2").collect()}
    if stats_by_arm.keys() != set(arms):
        return None, None
    arm_a, arm_b = (stats_by_arm[arm] for arm in arms)
    standard_error = math.sqrt(
        sum(arm.variance / arm.customers for arm in (arm_a, arm_b))
    )
    return arm_a.mean_spend - arm_b.mean_spend, standard_error
