"""Corpus jobs. Each applies one operator to a directory's tables and returns per-row results."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, expr, lit

from tillsight.llm import (
    convnet,
    credentials,
    decontamination,
    domains,
    embedding_dedup,
    jaccard_join,
    lengths,
    mixing,
    personal_data,
    quality,
    records,
    resharding,
)
from tillsight.llm.personal_examples import generate_synthetic_examples
from tillsight.llm.tokens import Encoder
from tillsight.operators.ranking import running_totals
from tillsight.session import is_local, target_parallelism
from tillsight.storage.scratch import materialize
from tillsight.storage.store import Store

END_OF_DOCUMENT = 2

# Reference implementation of ``benchmark_overlap`` in DuckDB SQL.
BENCHMARK_OVERLAP_SQL = (
    files(__package__) / "sql" / "benchmark_overlap.sql"
).read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition in local mode if there are too few input files to keep the cores busy."""
    spark = df.sparkSession
    if (
        is_local(spark)
        and 2 * len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    ):
        return df.repartition(target_parallelism(spark))
    return df


def train_quality_model(spark: SparkSession, data_dir: str) -> convnet.ByteNetwork:
    """Train the quality model on the documents and labels, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {quality.HELD_OUT}")
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    scored_df = quality.with_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id", f"{quality.HELD_OUT} AS held_out", "score", "predicted"
    )


def token_length_profile(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length and report what a context window of each length retains."""
    return lengths.length_profile(
        _read_texts(spark, data_dir), Encoder(spark, vocabulary)
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write the documents as binary token records, then read them back and summarize them."""
    return store_tokens(
        Store(spark, output), read_table(spark, data_dir, "documents"), vocabulary
    )


def store_tokens(
    store: Store, documents: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Write token records, then read them back and return each offset, length and checksum."""
    records.write_records(
        store, documents, Encoder(store.spark, vocabulary), END_OF_DOCUMENT
    )
    stored_df = records.read_records(store.reopened())
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a hash of those marked ``certain``."""
    model = personal_data.fit_span_model(generate_synthetic_examples(spark))
    detections = personal_data.with_personal_data(_read_texts(spark, data_dir), model)
    return _span_report(detections, personal_data.CERTAIN_KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a hash of those marked ``certain``."""
    detections = credentials.with_secrets(_read_texts(spark, data_dir))
    return _span_report(detections, credentials.CERTAIN_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    documents = _read_texts(spark, data_dir).selectExpr(
        "*", f"{decontamination.WORD_COUNT} AS n_words"
    )
    return decontamination.with_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and number of direct links."""
    annotated_df = jaccard_join.with_near_duplicates(_read_texts(spark, data_dir))
    return annotated_df.select("doc_id", "class_id", "n_links", "kept")


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, count: int = 16
) -> DataFrame:
    """Rebalance the document files into shards of equal byte size and return the assignments."""
    store = Store(spark, output)
    source_shards = resharding.Shards.of_files(read_table(spark, data_dir, "documents"))
    target_shards = resharding.reshard(store, source_shards, [1] * count)
    assignments = target_shards.read(spark).selectExpr(
        "doc_id",
        f"{resharding.ROW_SIZE_EXPR} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "shard",
    )
    return running_totals(
        materialize(assignments), "doc_id", ["shard"], rows="1L"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "running_rows - 1 AS slot",
        "int(NULL) AS grown_shard",
    )


def train_domain_model(
    spark: SparkSession, data_dir: str, column: str = "lang"
) -> domains.DomainModel:
    """Train a domain classifier that predicts ``column`` from document text."""
    documents = read_table(spark, data_dir, "documents")
    labels = documents.selectExpr("doc_id", f"{column} AS domain")
    return domains.fit_domain_model(documents, labels)


def domain_mixture(
    spark: SparkSession,
    data_dir: str,
    column: str = "lang",
    recipe: mixing.MixtureSettings = mixing.MixtureSettings(),
) -> DataFrame:
    """Compute per-document sampling rates and copy counts to meet each domain's token share."""
    model = train_domain_model(spark, data_dir, column)
    classified_df = domains.with_domains(
        _read_texts(spark, data_dir), model, Encoder(spark)
    )
    rates_df = mixing.with_sampling_rates(
        classified_df.drop("text"), model.domains, recipe
    )
    top_domain_index = expr("int(array_position(posterior, array_max(posterior)))")
    return rates_df.withColumn(
        "domain", element_at(lit(list(model.domains)), top_domain_index)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate component and number of direct links."""
    annotated_df = embedding_dedup.with_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )
    return annotated_df.select("vec_id", "n_links", "component_id", "kept")


def _span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report spans as ``kind:start:end``, sorted by start, then ``kinds`` order (others last)."""

    def format_spans(spans_expr: str) -> str:
        rank = (
            f"pmod(array_position(array{tuple(kinds)}, s.kind) - 1, {len(kinds) + 1})"
        )
        entry = f"struct(s.start, {rank} AS rank, concat_ws(':', s.kind, s.start, s.end) AS label)"
        return (
            f"array_join(sort_array(transform({spans_expr}, s -> {entry})).label, ',')"
        )

    certain_spans = "filter(spans, s -> s.certain)"
    return found.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({certain_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(certain_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
