"""Collect bounded, stratified samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillsight.functions.draws import KeyedRandom
from tillsight.functions.frames import top_per_group
from tillsight.storage.scratch import materialize


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> list[Row]:
    """Collect up to ``max_examples`` training rows of ``label``, ``label_rows`` and ``features``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. Each
    label gets an equal quota, sampled by id hash, and ``label_rows`` is its id count before
    sampling. Features are computed only for the sampled texts.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    valid_labels = materialize(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    label_counts_df = valid_labels.groupBy("label").count()
    label_counts = dict(label_counts_df.limit(max_examples + 1).collect())
    if len(label_counts) > max_examples:
        raise ValueError(
            f"{max_examples} examples cannot cover this many different labels"
        )
    if not label_counts:
        return []
    quota = max_examples // len(label_counts)
    random_expr = KeyedRandom(("doc_id",)).uniform("example")
    # Prefilter to about twice the quota so that no task has to rank all the rows of a label.
    candidates = valid_labels.join(broadcast(label_counts_df), "label").filter(
        f"{random_expr} * count < {2 * quota + 50}"
    )
    sampled_labels = top_per_group(candidates, "label", [expr(random_expr)], quota)
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "label",
            xxhash64("doc_id", "text").alias("draw"),
            features.alias("features"),
        )
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    return [
        Row(label=row.label, label_rows=label_counts[row.label], features=row.features)
        for row in examples.collect()
    ]
