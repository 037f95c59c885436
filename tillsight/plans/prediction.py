"""Jobs that train models on historical data, holding out the last 90 days for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.expressions import timestamp_literal
from tillsight.operators import cleaning, prediction, recommendations
from tillsight.sources import tables
from tillsight.storage.store import Store, job_store


def churn_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict churn (no purchase for 90 days) and write the evaluation metrics."""
    predictions = prediction.predict_churn(_build_examples(spark, data_dir))
    Store(spark, output).replace("churn_quality", prediction.churn_quality(predictions))
    return predictions.select("customer_id", "churn_probability", "churned")


def spend_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's 90-day spend and write the evaluation metrics."""
    predictions = prediction.predict_spend(_build_examples(spark, data_dir))
    Store(spark, output).replace("spend_quality", prediction.spend_quality(predictions))
    return predictions


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five new products per customer and write the holdout hit counts."""
    sales = cleaning.sales(tables.invoice_lines(spark, data_dir))
    cutoff = timestamp_literal(prediction.holdout_cutoff(sales))
    holdout_sales = sales.filter(f"invoice_ts >= {cutoff}")
    settings = recommendations.RecommenderSettings()
    with job_store(spark, output) as store, store.transaction():
        purchases = recommendations.Purchases.of(sales.filter(f"invoice_ts < {cutoff}"))
        recs = store.replace(
            "recommendations", recommendations.recommend(purchases, settings)
        )
        hits = recommendations.holdout_hits(
            recs, purchases, holdout_sales, settings.places
        )
        store.replace("recommendation_hits", hits)
    return recs


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.invoice_lines(spark, data_dir)
    cutoff = prediction.holdout_cutoff(cleaning.sales(raw))
    return prediction.build_customer_examples(cleaning.clean_lines(raw), cutoff)
