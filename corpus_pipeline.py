"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels``
and ``benchmark``. Every stage except the last returns exactly the ``documents`` columns. Null text
is treated as an empty string but remains null in the output. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide.llm import decontamination, pii, queries, tables
from raintide.llm.jaccard_join import drop_near_duplicates
from raintide.operators.workload import ensure_min_partitions
from raintide.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if none is labelled."""
    labels = queries.load_training_labels(spark, sf_dir, "quality")
    scored = queries.with_quality_score(_prepare_documents(docs), labels)
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(_prepare_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from any benchmark item."""
    benchmark = tables.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(_prepare_documents(docs), benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars``."""
    masked = pii.mask_personal_data(_prepare_documents(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add SHA-256 digests of the token ids and the decoded text."""
    return queries.with_token_digests(_prepare_documents(docs)).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "ids_sha256",
        "decoded_sha256",
    )


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(*DOCUMENT_COLUMNS))
