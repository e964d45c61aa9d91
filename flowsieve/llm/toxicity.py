"""Train a toxicity classifier on labelled documents and use it to score and filter corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.names import column
from flowsieve.llm.frames import (
    PortableBroadcast,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from flowsieve.llm.toxicity_model import TEXTS_PER_STEP, ToxicityModel
from flowsieve.sources.storage import materialize

MAX_EPOCHS = 25
MIN_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = 6000,
    max_bytes_per_label: int = 24 * 1024**2,
    max_steps: int = 400,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a hash-based sample of the labelled texts, capped by row count and bytes.

    The text is the only model input. Null labels and labels with no matching text are ignored,
    conflicting labels for a document resolve to toxic, and duplicate texts count once. If either
    class is missing, the model predicts a constant: the smoothed fraction of toxic texts, or 0.5
    when there are no labels.
    """
    texts = docs.select(column(id_column).alias("id"), text_bytes(text_column))
    doc_labels = labels.groupBy(column(id_column).alias("id")).agg(
        F.max(column(label_column).cast("int")).alias("label")
    )
    doc_labels = doc_labels.join(texts.select("id").distinct(), "id")
    sampled_labels = _sample_per_label(doc_labels, "id", max_texts_per_label, seed)
    sample = materialize(
        texts.join(F.broadcast(sampled_labels), "id").select("label", "text").dropna()
    )

    # Select texts by hash and size before collecting their contents to the driver.
    sample = sample.withColumn("key", F.xxhash64("label", "text"))
    sizes = sample.select("label", "key", F.length("text").alias("n_bytes")).distinct()
    sizes = (
        _sample_per_label(sizes, "key", max_texts_per_label, seed).toArrow().to_pandas()
    )
    sizes = sizes[sizes.n_bytes <= max_bytes_per_label].sort_values("key")
    within_budget = sizes[
        sizes.groupby("label").n_bytes.cumsum() <= max_bytes_per_label
    ]
    keys = docs.sparkSession.createDataFrame(pa.table({"key": within_budget.key}))
    texts, doc_labels = _collect_sample(
        sample.join(F.broadcast(keys), "key").distinct()
    )

    n_steps = min(max(MAX_EPOCHS * len(texts) // TEXTS_PER_STEP, MIN_STEPS), max_steps)
    return ToxicityModel.fit(texts, doc_labels, n_steps, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column in [0, 1]: the maximum toxicity over the text's overlapping windows.

    Scores weight both classes equally, regardless of class imbalance. Null texts and texts with no
    words score 0. Each row is scored independently, including long texts and duplicates. An existing
    `score` column is overwritten. Empty input returns an empty result.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: {"score": broadcast_model.value.score(texts)}, "score double"
    )
    return with_struct_fields(docs, score_udf(text_bytes(text_column)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    df = docs.select(F.struct("*").alias("row"), column(text_column).alias("text"))
    return score_toxicity(df, model).where(F.col("score") < threshold).select("row.*")


def _collect_sample(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect texts and labels in a deterministic order and free the intermediate copies."""
    table = sample.toArrow().sort_by("key")
    texts = table["text"].combine_chunks()
    labels = np.array(table["label"])
    del table
    pa.default_memory_pool().release_unused()
    return texts, labels


def _sample_per_label(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample up to `limit` rows per label, taking those with the lowest key hashes."""
    clean, toxic = (
        df.where(F.col("label") == label)
        .orderBy(F.xxhash64(F.lit(seed), key))
        .limit(limit)
        for label in (0, 1)
    )
    return clean.union(toxic)
