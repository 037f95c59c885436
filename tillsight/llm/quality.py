"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.llm import convnet
from tillsight.llm.samples import collect_labelled_sample
from tillsight.llm.tasks import apply_text_udf

# Selects a third of the documents, by id hash, as the holdout set for evaluating the classifier.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    max_chunks: int = 16,
    steps: int = 600,
    seed: int = DEFAULT_SEED,
) -> convnet.ByteNetwork:
    """Train the byte-level network on documents whose ``quality`` in ``labels`` is 0 or 1.

    Training uses at most ``max_examples`` documents and ``max_chunks`` evenly spaced chunks of
    each, which is 16 MB by default. Other label values and nulls are ignored. If either class is
    missing, the model always predicts the smoothed positive rate, which is 0.5 with no labels.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    chunks = apply_text_udf(
        lambda text: convnet.chunk_text(text, max_chunks).tobytes(), pa.binary()
    )
    sample = collect_labelled_sample(documents, valid_labels, chunks, max_examples)
    label_counts = {0: 0, 1: 0} | {row.label: row.label_rows for row in sample}
    return convnet.train(
        [
            np.frombuffer(row.features, np.int16).reshape(-1, convnet.CHUNK_BYTES)
            for row in sample
        ],
        np.array([row.label for row in sample], int),
        positive_share=(label_counts[1] + 1) / (label_counts[0] + label_counts[1] + 2),
        steps=steps,
        seed=seed,
    )


def with_quality(documents: DataFrame, model: convnet.ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``predicted``.

    ``predicted`` is 1 if the score is at least 0.5. The score depends only on the text, so
    duplicate rows get the same score, and a null text is treated as empty. Long texts are scored in
    small batches of chunks. No shuffle is needed, and empty input returns an empty DataFrame.
    """
    scored = documents.withColumn(
        "score", apply_text_udf(model.probability, pa.float64())
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))
