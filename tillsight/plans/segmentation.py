"""Jobs that profile customers by RFM features and rule-based segments."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.frames import create_small_df
from tillsight.operators import cleaning, customer_lists, playbook, segments
from tillsight.operators.quantiles import approximate_quantiles
from tillsight.plans.analysis import analyze_history
from tillsight.schema import MEASURES
from tillsight.sources import tables
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store


def customer_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's RFM features, average order value, purchase span and home country."""
    return Store(spark, output).replace(
        "customer_rfm", analyze_history(spark, data_dir).rfm
    )


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles of recency, frequency and monetary value."""
    rows = [
        (measure, quartiles.count, *quartiles.at.values())
        for measure, quartiles in analyze_history(spark, data_dir).quartiles.items()
    ]
    schema = "measure string, customers bigint, q25 double, q50 double, q75 double"
    return create_small_df(spark, rows, schema)


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each customer one of the six segments and write the result partitioned by segment."""
    customers = analyze_history(spark, data_dir).segments
    return Store(spark, output).replace(
        "customers", customers, partition_by=["segment"]
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count and revenue per segment."""
    return analyze_history(spark, data_dir).summary


def radar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's radar chart scores (0 to 100 on four axes) and colour."""
    summary = analyze_history(spark, data_dir).summary
    return playbook.radar_scores(summary, tables.segment_playbook(spark, data_dir))


def customer_actions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the campaign list: each customer with the guidance and actions for their segment."""
    customers = analyze_history(spark, data_dir).segments
    actions = playbook.customer_actions(
        customers, tables.segment_playbook(spark, data_dir)
    )
    return Store(spark, output).replace("campaign", actions, partition_by=["segment"])


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 2,000 segmented customers for charts."""
    return customer_lists.sample_customers(analyze_history(spark, data_dir).segments)


def segment_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each segment's full customer list with a page size of 500."""
    customers = analyze_history(spark, data_dir).segments
    pages = customer_lists.paginate(
        customers.select("customer_id", "segment", *MEASURES)
    )
    return pages.select("customer_id", "segment", "page_no", "place", *MEASURES)


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers within each country and return both their local and overall segments."""
    customers = analyze_history(spark, data_dir).segments
    customers = customers.withColumnRenamed("segment", "overall_segment")
    return segments.assign_segments_within(customers, "country").selectExpr(
        "customer_id",
        "country",
        "group_size AS country_customers",
        "segment AS local_segment",
        "overall_segment",
    )


def rfm_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 4 on each RFM measure, for finer targeting than segments."""
    analysis = analyze_history(spark, data_dir)
    return segments.quartile_scores(analysis.rfm, analysis.quartiles)


def champion_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra orders and spend each loyal customer needs to reach the top segment."""
    analysis = analyze_history(spark, data_dir)
    return segments.champion_gap(analysis.segments, analysis.thresholds)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend to measure revenue concentration."""
    return customer_lists.spend_concentration(analyze_history(spark, data_dir).rfm)


def win_back_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each at-risk customer's top three products for a personalised win-back offer."""
    analysis = analyze_history(spark, data_dir)
    at_risk = analysis.segments.filter(f"segment = '{segments.AT_RISK}'")
    # Cleaning one segment's lines again is cheaper than materializing all cleaned lines.
    lines = cleaning.clean_lines(
        materialize(customer_lists.filter_lines_by_customers(analysis.raw, at_risk))
    )
    return customer_lists.top_products_per_customer(lines)


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the RFM quartiles in a single pass, with a rank error of at most 0.05%."""
    estimates = approximate_quantiles(analyze_history(spark, data_dir).rfm, MEASURES)
    rows = [
        (measure, round(probability * 100), quartiles.count, value)
        for measure, quartiles in estimates.items()
        for probability, value in quartiles.at.items()
    ]
    schema = "measure string, percent int, customers bigint, estimate double"
    return create_small_df(spark, rows, schema)


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using approximate quartiles and include the thresholds in the output."""
    rfm = analyze_history(spark, data_dir).rfm.select("customer_id", *MEASURES)
    thresholds = segments.Thresholds.from_quartiles(
        approximate_quantiles(rfm, MEASURES)
    )
    return segments.with_thresholds(
        segments.assign_segments(rfm, thresholds), thresholds
    )
