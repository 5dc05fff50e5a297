"""Named queries that run the operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide.llm import (
    bpe,
    decontamination,
    language_model,
    pii,
    quality,
    sharding,
    tables,
    toxicity,
    vector_search,
)
from raintide.llm.jaccard_join import jaccard_join

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 24

# Documents are hashed into five folds by ID. Each model holds out one fold for evaluation.
NUM_FOLDS = 5
CLASSIFIER_HOLDOUT_FOLD = 0
LANGUAGE_MODEL_HOLDOUT_FOLD = 1

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
QUANTISATION_SCALE = 256

# PII kinds that have a fixed format and can be detected without a keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")


def in_fold(fold: int) -> Column:
    """Return whether a document belongs to ``fold``. Always false when ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load one column of ``labels`` as ``(doc_id, label)``, excluding the held-out fold."""
    labels = tables.read(spark, data_dir, "labels").filter(
        ~in_fold(CLASSIFIER_HOLDOUT_FOLD)
    )
    return labels.select("doc_id", F.col(label_column).alias("label"))


def with_token_digests(documents: DataFrame) -> DataFrame:
    """Add each text's token IDs, token count, and SHA-256 digests of the IDs and decoded text."""
    encoded = bpe.round_trip(documents, bpe.BytePairTokenizer.from_file(TOKENIZER_FILE))
    return encoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": _digest(F.col("token_ids").cast("array<string>"), " "),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality classifier and add its ``score``.

    The metadata features are a document's size class and whether it is plain ASCII. Language and
    source are excluded so that documents are not filtered on those labels.
    """
    length = F.coalesce(F.length("text"), F.lit(0))
    metadata = {
        "size_class": F.floor(F.log2(length + 1)),
        "is_ascii": F.coalesce(F.octet_length("text") == length, F.lit(True)),
    }
    enriched = documents.withColumns(metadata)
    return quality.score_quality(
        enriched, quality.fit_quality(enriched, labels, list(metadata))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    digests = with_token_digests(tables.load_texts(spark, data_dir))
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the threshold to be kept."""
    labels = load_training_labels(spark, data_dir, "quality")
    return _select_predictions(
        with_quality_score(tables.load_texts(spark, data_dir), labels),
        QUALITY_THRESHOLD,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(tables.load_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline."""
    is_training = ~in_fold(LANGUAGE_MODEL_HOLDOUT_FOLD)
    scores = language_model.score_corpus(
        tables.load_texts(spark, data_dir), is_training
    )
    held_out = (~F.col("trained_on")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched items."""
    benchmark = tables.read(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        tables.load_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the fixed-format kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return pii.find_personal_data(tables.load_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _digest(format_spans(filter_spans(*PATTERN_KINDS)), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents = tables.load_texts(spark, data_dir)
    model = toxicity.fit_toxicity(
        documents, load_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(documents, model), TOXICITY_THRESHOLD
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for readers to verify.

    Shards are balanced by bytes. Adding a shard moves their boundaries, so assignments are not
    stable under resharding and ``grown_shard`` is always null.
    """
    records = tables.read(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        sharding.text_group_key().alias("group"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.assign_shards(
        records, NUM_SHARDS, F.col("size"), F.col("group")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product.

    Self-matches are excluded.
    """
    vector = vector_search.quantise(F.col("embedding"), QUANTISATION_SCALE)
    vectors = tables.read(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.top_inner_products(
        query_vectors, vectors, NUM_NEIGHBOURS, skip_own=True
    )


def _digest(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(CLASSIFIER_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
