"""Jobs that run the full analysis, publish the results and serve dashboard queries."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import customer_lists, dashboard, model_selection, revenue
from tillsight.operators.audit import control_totals
from tillsight.operators.playbook import radar_scores
from tillsight.operators.segments import SEGMENTS
from tillsight.plans.analysis import CustomerAnalysis, analyze_history
from tillsight.schema import RFM_COLUMNS
from tillsight.session import run_concurrently
from tillsight.sources import csv_files, csv_ingest, tables
from tillsight.storage.store import Store, job_store

CUSTOMERS_TABLE = "rfm_full"

# Published reports of bounded size, mapped to their sort keys.
REPORT_ORDER = {
    "audit": ["raw_rows"],
    "rfm_sample": ["customer_id"],
    "k_analysis": ["k"],
    "best_k": ["k"],
    "explained_var": ["component"],
    "seg_summary": ["segment"],
    "seg_stats": ["segment"],
    "top_products": ["segment", "place"],
    "country_rev": ["place"],
    "monthly_rev": ["month"],
    "seg_meta": ["segment"],
}

# The amount column summed to reconcile each published dataset with the others.
_MONEY_COLUMNS = {
    CUSTOMERS_TABLE: "monetary",
    "audit": "total_revenue",
    "seg_summary": "total_revenue",
    "top_products": "revenue",
    "country_rev": "revenue",
    "monthly_rev": "revenue",
}


def store_analysis(
    store: Store, analysis: CustomerAnalysis, playbook: DataFrame | None, format: str
) -> None:
    """Atomically overwrite all analysis results; an interrupted run keeps the previous results.

    If a playbook is given, the three dashboard-only datasets are also written. The business
    reports do not depend on the models, so they are written concurrently with model fitting.
    """
    spark = store.spark
    lines = analysis.lines
    customers = analysis.segments
    summary = analysis.summary
    components = analysis.components

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        partition_by = ["segment"] if name == CUSTOMERS_TABLE else []
        store.replace(name, build(), partition_by, format)

    def write_all(datasets: dict[str, Callable[[], DataFrame]]) -> None:
        run_concurrently(
            spark, *(partial(write, *dataset) for dataset in datasets.items())
        )

    reports = {
        "audit": lambda: analysis.audit,
        "seg_summary": lambda: summary,
        "explained_var": lambda: components.to_frame(spark),
        "top_products": lambda: revenue.top_products(lines, customers),
        "country_rev": lambda: revenue.top_countries(analysis.sales),
        "monthly_rev": lambda: revenue.monthly_revenue(analysis.sales),
    }
    if playbook is not None:
        reports["seg_meta"] = lambda: playbook
        reports["seg_stats"] = lambda: radar_scores(summary, playbook)

    def fit_and_write_models() -> None:
        sweep, scored = analysis.sweep, analysis.customers
        model_outputs = {
            CUSTOMERS_TABLE: lambda: scored,
            "k_analysis": lambda: model_selection.build_sweep_table(spark, sweep),
            "best_k": lambda: model_selection.build_best_k_table(spark, sweep),
        }
        if playbook is not None:
            model_outputs["rfm_sample"] = lambda: customer_lists.sample_customers(
                scored
            )
        write_all(model_outputs)

    with store.transaction():
        run_concurrently(spark, fit_and_write_models, partial(write_all, reports))


def full_customer_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run cleaning, RFM, k selection, clustering, PCA and segmentation, and write all results."""
    with job_store(spark, output) as store:
        analysis = _build_full_analysis(tables.invoice_lines(spark, data_dir))
        store_analysis(store, analysis, playbook=None, format="parquet")
    return store.read(CUSTOMERS_TABLE)


def publish(spark: SparkSession, data_dir: str, output: str | None = None) -> Store:
    """Analyse the input CSV files and publish twelve JSON datasets to ``output``.

    Malformed records are excluded from the dashboard and quarantined under ``_rejected``.
    """
    playbook = tables.segment_playbook(spark, data_dir)
    with job_store(spark, output) as store:
        validated = csv_ingest.validate_and_materialize(
            tables.invoice_csv(spark, data_dir)
        )
        analysis = _build_full_analysis(csv_ingest.accepted_records(validated))
        quarantine_store = Store(spark, store.folder / "_rejected")
        run_concurrently(
            spark,
            lambda: store_analysis(store, analysis, playbook, "json"),
            lambda: quarantine_store.replace(
                csv_ingest.QUARANTINE_TABLE, csv_ingest.rejected_records(validated)
            ),
        )
    return store.reopened()


def publish_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    headers: Mapping[str, str] | None = None,
    date_format: str | None = None,
    playbook: DataFrame | None = None,
) -> DataFrame:
    """Publish the dashboard datasets from an external CSV export and return the customers.

    See ``read_invoice_csv`` for parsing details. If the run fails or the input is empty, the
    previous results are left unchanged.
    """
    playbook = (
        tables.segment_playbook(spark, data_dir) if playbook is None else playbook
    )
    with job_store(spark, output) as store:
        raw = csv_files.read_invoice_csv(spark, data_dir, headers, date_format)
        # The reader already materialized the records, so skip materializing the cleaned lines.
        analysis = CustomerAnalysis(raw, all_reports=True)
        if raw.isEmpty():
            return analysis.segments.limit(0)
        store_analysis(store, analysis, playbook, "json")
    return store.reopened().read(CUSTOMERS_TABLE).select(*RFM_COLUMNS, "segment")


def publish_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard datasets from CSV files and return control totals for each."""
    store = publish(spark, data_dir, output)
    datasets = {name: store.read(name) for name in (CUSTOMERS_TABLE, *REPORT_ORDER)}
    return control_totals(datasets, _MONEY_COLUMNS).withColumnRenamed("name", "dataset")


def read_overview(store: Store) -> DataFrame:
    """Return all published datasets except the full customer table as a single nested row."""
    return dashboard.overview(
        {name: store.read(name) for name in REPORT_ORDER}, REPORT_ORDER
    )


def read_segment_detail(store: Store, names: Sequence[str]) -> DataFrame:
    """Return the drill-down for the named segments, reading only their customer partitions."""
    datasets = (CUSTOMERS_TABLE, "seg_meta", "seg_summary", "top_products")
    return dashboard.segment_detail(names, *map(store.read, datasets))


def dashboard_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the results from CSV files and return the dashboard overview."""
    return read_overview(publish(spark, data_dir, output))


def segment_detail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Publish the drill-down datasets and return the detail for each segment in ``names``.

    Segment names must match exactly; an unknown name yields an empty result.
    """
    with job_store(spark, output) as store, store.transaction():
        analysis = analyze_history(spark, data_dir, reuse_lines=True)
        lines = analysis.lines
        customers = analysis.segments
        run_concurrently(
            spark,
            lambda: store.replace(CUSTOMERS_TABLE, customers, partition_by=["segment"]),
            lambda: store.replace("seg_meta", tables.segment_playbook(spark, data_dir)),
            lambda: store.replace("seg_summary", analysis.summary),
            lambda: store.replace(
                "top_products", revenue.top_products(lines, customers)
            ),
        )
    return read_segment_detail(store.reopened(), names)


def reload_published_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write segmented customers as JSON and read them back as a downstream consumer would."""
    store = Store(spark, output)
    store.replace(
        "customers", analyze_history(spark, data_dir).segments, ["segment"], "json"
    )
    return store.reopened().read("customers")


def _build_full_analysis(raw: DataFrame) -> CustomerAnalysis:
    return CustomerAnalysis(raw, reuse_lines=True, all_reports=True)
