"""Predict customer churn and spend from purchase history.

A model for the period after a cutoff is trained on the preceding period, with features as of its
start and labels from purchases up to the cutoff. No data at or after the cutoff leaks into training.
"""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tillsight.functions.expressions import (
    double,
    elapsed_days,
    aliased_exprs,
    timestamp_literal,
)
from tillsight.operators.ranking import running_totals
from tillsight.operators.rfm import SNAPSHOT_OFFSET
from tillsight.storage.scratch import materialize

HORIZON = timedelta(days=90)

# Keeps the coefficients finite when features are collinear or separate the labels perfectly.
_RIDGE_PENALTY = 1e-3

_FEATURES = {
    "log_idle": "log1p(idle_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_visits": "log1p(visits)",
    "log_spend": "log1p(spend)",
    "log_recent_visits": "log1p(recent_visits)",
    "log_recent_spend": "log1p(recent_spend)",
    "idle_share": "idle_days / (tenure_days + 1)",
    # Time since the last visit, relative to the customer's mean interval between visits.
    "log_overdue": "log1p(idle_days * (visits - 1) / (tenure_days - idle_days + 1))",
}


def holdout_cutoff(sales: DataFrame, horizon: timedelta = HORIZON) -> datetime | None:
    """Return the start of the holdout period, the latest period of length ``horizon``."""
    latest_ts = sales.selectExpr("max(invoice_ts)").first()[0]
    return None if latest_ts is None else latest_ts + (SNAPSHOT_OFFSET - horizon)


def build_customer_examples(
    lines: DataFrame, cutoff: datetime | None, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build each customer's features and ``next_spend`` label at two snapshot times.

    Rows with ``is_training`` are computed as of one ``horizon`` before the cutoff, the others as
    of the cutoff itself. A visit is a 24-hour window, aligned to the cutoff, with a purchase.
    """
    age = elapsed_days("invoice_ts", timestamp_literal(cutoff))
    visits = (
        lines.filter("invoice_ts IS NOT NULL")
        .selectExpr("customer_id", "line_total", f"{age} AS age")
        .groupBy("customer_id", *aliased_exprs(day="ceil(age)"))
        .agg(*aliased_exprs(age="min(age)", amount="sum(line_total)"))
    )
    horizon_days = horizon.days
    snapshots = (
        f"stack(2, true, age - {horizon_days}, false, age) AS (is_training, age)"
    )
    is_past = "age > 0"
    is_recent = f"age > 0 AND age <= {horizon_days}"
    return materialize(
        visits.selectExpr("customer_id", "amount", snapshots)
        .filter(f"age > -{horizon_days}")
        .groupBy("customer_id", "is_training")
        .agg(
            *aliased_exprs(
                idle_days=f"min(IF({is_past}, age, NULL))",
                tenure_days="max(age)",
                visits=f"count_if({is_past})",
                spend=f"double(sum(IF({is_past}, amount, 0)))",
                recent_visits=f"count_if({is_recent})",
                recent_spend=f"double(sum(IF({is_recent}, amount, 0)))",
                next_spend=f"double(sum(IF({is_past}, 0, amount)))",
            )
        )
        .filter("visits > 0")
    )


def predict_churn(examples: DataFrame) -> DataFrame:
    """Predict each customer's probability of no purchase in the period, by logistic regression."""
    log_odds = _fit_linear_predictor(examples, "double(next_spend = 0)", "binomial")
    return examples.filter("NOT is_training").selectExpr(
        "customer_id",
        f"1 / (1 + exp(-({log_odds}))) AS churn_probability",
        "next_spend = 0 AS churned",
        "idle_days",
    )


def predict_spend(examples: DataFrame) -> DataFrame:
    """Predict each customer's spend in the period, by linear regression on ``ln(1 + spend)``.

    Predictions approximate the median rather than the mean, so they rank customers well but their
    sum underestimates total revenue.
    """
    log_spend = _fit_linear_predictor(examples, "log1p(next_spend)", "gaussian")
    # Cap the exponent to keep extreme extrapolations finite; no stored amount reaches exp(80).
    return examples.filter("NOT is_training").selectExpr(
        "customer_id",
        f"expm1(least(greatest({log_spend}, 0D), 80D)) AS predicted_spend",
        "next_spend AS actual_spend",
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the model with idle-time ranking and best-constant baselines.

    The ROC AUC is exact: the probability that a churned customer scores higher than a retained
    one, with ties counting half.
    """
    scores = "stack(2, 'model', churn_probability, 'idle_time', idle_days) AS (ranking, score)"
    score_stats = (
        predictions.selectExpr("*", scores)
        .groupBy("ranking", "score")
        .agg(
            *aliased_exprs(
                lost="count_if(churned)",
                kept="count_if(NOT churned)",
                error="sum(pow(churn_probability - int(churned), 2))",
            )
        )
    )

    def sum_sql(ranking: str, expr: str) -> str:
        return f"sum(IF(ranking = '{ranking}', double({expr}), NULL))"

    def auc_sql(ranking: str) -> str:
        concordant_pairs = sum_sql(ranking, "lost * (running_stayers - kept / 2)")
        return f"try_divide({concordant_pairs}, {sum_sql(ranking, 'lost')} * {sum_sql(ranking, 'kept')})"

    customer_count = sum_sql("model", "lost + kept")
    churn_rate = f"({sum_sql('model', 'lost')} / {customer_count})"
    return running_totals(score_stats, "score", ["ranking"], stayers="kept").agg(
        *aliased_exprs(
            customers=f"bigint(coalesce({customer_count}, 0))",
            churn_rate=churn_rate,
            auc=auc_sql("model"),
            idle_time_auc=auc_sql("idle_time"),
            squared_error=f"{sum_sql('model', 'error')} / {customer_count}",
            constant_squared_error=f"{churn_rate} * (1 - {churn_rate})",
        )
    )


def spend_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error of the model and of the best constant."""
    return predictions.agg(
        *aliased_exprs(
            customers="count(*)",
            log_error="sqrt(avg(pow(log1p(predicted_spend) - log1p(actual_spend), 2)))",
            constant_log_error="stddev_pop(log1p(actual_spend))",
        )
    )


def _fit_linear_predictor(examples: DataFrame, label: str, family: str) -> str:
    """Fit a generalised linear model to the training rows, and return its predictor as SQL."""
    training = examples.filter("is_training").select(
        *aliased_exprs(label=label, **_FEATURES)
    )
    variance_checks = (
        f"min({column}) < max({column}) AS {column}" for column in training.columns
    )
    stats = training.selectExpr(
        "count(*) AS rows", "sum(label) AS total", *variance_checks
    ).first()
    features = [name for name in _FEATURES if stats[name]]
    if not (stats.label and features):
        return _baseline_predictor(family, stats.rows, stats.total or 0.0)

    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        training
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(vectors)
    return _weighted_sum_sql(
        model.intercept, model.coefficients, [_FEATURES[f] for f in features]
    )


def _baseline_predictor(family: str, num_rows: int, label_sum: float) -> str:
    """Return a fallback predictor as SQL, for training data that is insufficient or constant."""
    if family == "gaussian":
        return double(label_sum / num_rows) if num_rows else "log1p(recent_spend)"
    # Start from the Laplace-smoothed churn rate and increase the log-odds with idle time.
    base_log_odds = math.log((label_sum + 1) / (num_rows - label_sum + 1))
    return f"{double(base_log_odds)} + ln((idle_days + 1) / {HORIZON.days})"


def _weighted_sum_sql(
    intercept: float, weights: Sequence[float], terms: Sequence[str]
) -> str:
    weighted_terms = (
        f"{double(weight)} * ({term})" for weight, term in zip(weights, terms)
    )
    return " + ".join([double(intercept), *weighted_terms])
