"""Sample labelled documents for classifier training, subject to row and byte limits."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.storage import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and total text bytes in a training sample."""

    documents: int = 20_000
    text_bytes: int = 64 * 2**20


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Deterministically sample documents that have a ``label`` of 0 or 1 in ``labels``.

    Ids are sampled first, so only the sampled texts are shuffled. Examples are deduplicated by
    text, and conflicting labels resolve to 1. The result has the columns of ``documents``, plus
    ``label`` and ``example``, a hash of the text.
    """
    labels_by_doc = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limits.documents)
    )
    sample = materialize(
        documents.join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", F.coalesce("text", F.lit("")))
        .filter(F.octet_length("text") <= limits.text_bytes)
        .groupBy(F.xxhash64("text").alias("example"))
        .agg(F.max(F.struct("label", *documents.columns)).alias("chosen"))
        .select(
            "example", "chosen.*", F.octet_length("chosen.text").alias("text_bytes")
        )
    )
    sizes = (
        sample.select("example", "text_bytes")
        .orderBy("example")
        .limit(limits.documents)
    )
    text_hashes, text_bytes = (column.to_numpy() for column in sizes.toArrow().columns)
    within_limit = text_hashes[np.cumsum(text_bytes) <= limits.text_bytes]
    cutoff_hash = int(within_limit[-1]) if len(within_limit) else None
    return sample.filter(F.col("example") <= F.lit(cutoff_hash)).drop("text_bytes")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
