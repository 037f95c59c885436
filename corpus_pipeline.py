"""Pipeline that turns raw documents into training-ready token records.

Each stage takes a Spark session, the documents output by the previous stage, and the input
directory containing the labels and benchmark. All stages but the last are filters: they return
input rows unchanged, including any extra columns, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontamination import with_contamination
from tillsight.llm.documents import restore_columns, alias_passthrough_columns
from tillsight.llm.domains import with_domains
from tillsight.llm.jaccard_join import drop_near_duplicates
from tillsight.llm.jobs import (
    train_domain_model,
    train_quality_model,
    repartition_for_parallelism,
    read_table,
    store_tokens,
)
from tillsight.llm.mixing import MixtureSettings, resample_domains
from tillsight.llm.quality import with_quality
from tillsight.llm.tokens import Encoder
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is scored as an empty string."""
    scored = with_quality(
        alias_passthrough_columns(docs), train_quality_model(spark, sf_dir)
    )
    return restore_columns(scored.filter("predicted = 1"), docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate class. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    flagged = with_contamination(
        alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return restore_columns(flagged.filter("NOT contaminated"), docs)


def balance_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the dominant languages. Never upsample, as that would undo deduplication."""
    model = train_domain_model(spark, sf_dir)
    classified = with_domains(alias_passthrough_columns(docs), model, Encoder(spark))
    return restore_columns(
        resample_domains(classified, model.domains, MixtureSettings(max_rate=1)), docs
    )


def write_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one token record per row and return a report built by reading the files back."""
    return store_tokens(Store(spark, output), docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_domains),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = repartition_for_parallelism(read_table(spark, sf_dir, "documents"))
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, output))
