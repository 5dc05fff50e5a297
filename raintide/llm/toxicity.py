"""Toxicity scoring by the log-likelihood ratio of two class-conditional Kneser-Ney language models.

Each class has an interpolated model that backs off from bigrams to words, from words to their
stems, and from stems to counts shared by both classes:

    bigram P(w | h) = (discounted(h w) + backoff(h) P(w)) / count(h)
    word   P(w)     = (discounted(w) + backoff(all words) P(s) Shared(w | s)) / count(all words)
    stem   P(s)     = (discounted(s) + backoff(all stems) Shared(s)) / count(all stems)

A word's count is its continuation count, the number of distinct words that precede it. A stem's
count is the backoff mass of its words, and the shared counts pool the backoff mass of both classes.
A term too rare or too evenly distributed to discriminate between the classes is fully discounted.
This cancels sampling noise between the classes, which would otherwise mask a few toxic terms.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.llm.arrays import extend_hash
from raintide.llm.examples import SampleLimits, sample_labelled_documents, sigmoid
from raintide.llm.tasks import append_columns, split_batches, broadcast_model
from raintide.llm.words import (
    SPLIT_ON_PUNCTUATION,
    WordBatch,
    as_bytes,
    hash_words,
    split_words,
)
from raintide.operators.workload import ensure_min_partitions
from raintide.storage import scratch_tables

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
STEM_BYTES = 5

# Minimum likelihood-ratio statistic for a term to count as discriminative (p = 0.001).
MIN_G_STATISTIC = 10.83

# Interpolation weight of the bigram model relative to the word model. Without it, a passage
# repeated in one class would bias every other use of its words towards the other class.
BIGRAM_WEIGHT = 0.1


@dataclass(frozen=True)
class _Table:
    """Lookup table of numeric rows keyed by hash. Missing keys map to a final row of zeros."""

    keys: pd.Index
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Table":
        keys, *columns = (column.to_numpy() for column in table.sort_by("key").columns)
        rows = np.vstack([np.column_stack(columns), np.zeros(len(columns))])
        return cls(pd.Index(keys.view(np.uint64)), rows)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.rows[self.keys.get_indexer(hashes)]


@dataclass(frozen=True)
class ToxicityModel:
    """The language models of both classes. Their size is bounded by the training sample's bytes.

    Attributes:
        pairs, histories: Per class, each bigram's discounted count as a fraction of its history's
            count, and the sum of those fractions for each history.
        words: The discounted count per class, then the backoff mass summed over both classes.
        stems: The same columns as ``words``, then the count summed over both classes.
        slope, intercept: Linear calibration from the per-word log-likelihood ratio to log-odds.
    """

    pairs: _Table
    histories: _Table
    words: _Table
    stems: _Table
    word_totals: np.ndarray
    freed_totals: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, words: WordBatch) -> np.ndarray:
        """Return each word's probability given the previous word, with one column per class."""
        hashes = hash_words(words.vocabulary)
        word_stats = self.words[hashes]
        stem_stats = self.stems[_hash_stems(words)]
        shared_stem_probs = (stem_stats[:, 2:3] + 1) / (
            self.freed_totals.sum() + len(self.stems.keys) + 1
        )
        shared_word_probs = np.where(word_stats[:, 2:] > 0, word_stats[:, 2:], 1) / (
            stem_stats[:, 3:] + 1
        )

        # Add a pseudocount so that a class without examples falls back to the shared model.
        backoff_counts = (
            stem_stats[:, :2] + (self.freed_totals + 1) * shared_stem_probs
        ) * shared_word_probs
        unigram_probs = ((word_stats[:, :2] + backoff_counts) / (self.word_totals + 1))[
            words.ids
        ]
        history_hashes, bigram_hashes = _hash_bigrams(words, hashes[words.ids])
        return unigram_probs + BIGRAM_WEIGHT * (
            self.pairs[bigram_hashes] - self.histories[history_hashes] * unigram_probs
        )

    def log_likelihoods(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's mean log-probability per word (natural log), one array per class."""
        words = split_words(as_bytes(texts), SPLIT_ON_PUNCTUATION)
        log_probs = np.log(self.probabilities(words))
        word_counts = np.maximum(words.counts, 1)
        return [
            np.bincount(words.owners, column, len(texts)) / word_counts
            for column in log_probs.T
        ]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on a sample of labelled documents. ``labels`` is ``(doc_id, label)``, 1 for toxic.

    Null labels and ids are ignored. With no training data, every text scores 0.5.
    """
    sample_df = ensure_min_partitions(
        sample_labelled_documents(documents.select("doc_id", "text"), labels, bound)
    )
    model = _estimate_model(sample_df)
    scored_df = score_toxicity(sample_df, model).select(
        "example", "label", *_LOG_LIKELIHOOD_COLUMNS
    )
    _, sample_labels, ordinary_ll, toxic_ll = (
        c.to_numpy() for c in scored_df.toArrow().sort_by("example").columns
    )
    slope, intercept = _fit_logistic_calibration(toxic_ll - ordinary_ll, sample_labels)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the per-word log-likelihood under each class, and ``score``, the toxicity probability.

    Null texts and texts without words get a log-likelihood of 0 for both classes. Rows are scored
    independently, so identical texts get identical scores.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def score_texts(texts: pa.Array) -> list:
        ordinary_ll, toxic_ll = model_broadcast.value.log_likelihoods(texts)
        log_odds = (
            model_broadcast.value.slope * (toxic_ll - ordinary_ll)
            + model_broadcast.value.intercept
        )
        return [ordinary_ll, toxic_ll, sigmoid(log_odds)]

    output_ddl = ", ".join(
        f"{name} double" for name in (*_LOG_LIKELIHOOD_COLUMNS, "score")
    )
    return append_columns(documents, "text string", score_texts, output_ddl)


_LOG_LIKELIHOOD_COLUMNS = [f"{name}_log_likelihood" for name in CLASSES]
_TEXT_COUNT_COLUMNS = [f"{name}_texts" for name in CLASSES]
_DISCOUNTED_COUNT_COLUMNS = [f"{name}_kept" for name in CLASSES]
_BACKOFF_MASS_COLUMNS = [f"{name}_freed" for name in CLASSES]


def _hash_stems(words: WordBatch) -> np.ndarray:
    return hash_words(word[:STEM_BYTES] for word in words.vocabulary)


def _hash_bigrams(
    words: WordBatch, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's history hash (the previous word, 0 at a text's start) and bigram hash."""
    history_hashes = np.roll(hashes, 1)
    history_hashes[words.bounds[:-1][words.counts > 0]] = 0
    return history_hashes, extend_hash(history_hashes, hashes)


def _extract_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct bigrams. ``new_word`` flags a word's first occurrence in a text."""
    for chunk in split_batches(batches, "text"):
        words = split_words(as_bytes(chunk["text"]), SPLIT_ON_PUNCTUATION)
        word_hashes = words.hashes()
        history_hashes, bigram_hashes = _hash_bigrams(words, word_hashes)
        stem_hashes = _hash_stems(words)[words.ids]
        hash_columns = {
            "key": bigram_hashes,
            "history": history_hashes,
            "word": word_hashes,
            "stem": stem_hashes,
        }
        bigrams_pdf = pd.DataFrame(
            {name: column.view(np.int64) for name, column in hash_columns.items()}
        )
        bigrams_pdf = bigrams_pdf.assign(text=words.owners).drop_duplicates(
            ["text", "key"]
        )
        bigrams_pdf["label"] = chunk["label"].to_numpy()[bigrams_pdf["text"]]
        bigrams_pdf["new_word"] = ~bigrams_pdf.duplicated(["text", "word"])
        yield pa.RecordBatch.from_pandas(
            bigrams_pdf.drop(columns="text"), preserve_index=False
        )


def _is_discriminative(count_columns: list[str], toxic_prior: float) -> Column:
    """Test whether per-class counts deviate from the class priors (G-test; Dunning, 1993)."""
    total = F.col(count_columns[0]) + F.col(count_columns[1])
    terms = [
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / (total * prior))
        ).otherwise(0.0)
        for name, prior in zip(count_columns, (1 - toxic_prior, toxic_prior))
    ]
    return 2 * (terms[0] + terms[1]) >= MIN_G_STATISTIC


def _apply_discounting(counts_df: DataFrame, toxic_prior: float) -> DataFrame:
    """Split each term's per-class count into a discounted count and backoff mass.

    Both the counts and the document frequencies must be significant, so that neither one
    repetitive text nor many copies of one passage can make a word discriminative.
    """
    is_significant = _is_discriminative(
        list(CLASSES), toxic_prior
    ) & _is_discriminative(_TEXT_COUNT_COLUMNS, toxic_prior)
    counts_df = counts_df.withColumn("telling", is_significant)
    for count, discounted_col, backoff_col in zip(
        map(F.col, CLASSES), _DISCOUNTED_COUNT_COLUMNS, _BACKOFF_MASS_COLUMNS
    ):
        discount = F.when(F.col("telling"), F.least(count, F.lit(DISCOUNT))).otherwise(
            count
        )
        counts_df = counts_df.withColumns(
            {discounted_col: count - discount, backoff_col: discount}
        )
    return counts_df


def _estimate_model(sample_df: DataFrame) -> ToxicityModel:
    class_filters = [F.col("label") == label for label in range(len(CLASSES))]
    class_sizes = sample_df.agg(
        *(F.sum(F.when(in_class, F.octet_length("text"))) for in_class in class_filters)
    ).first()
    ordinary_bytes, toxic_bytes = ((size or 0) + 1 for size in class_sizes)
    toxic_prior = toxic_bytes / (ordinary_bytes + toxic_bytes)

    schema = "key long, history long, word long, stem long, label int, new_word boolean"
    first_occurrence_columns = [f"{name}_opens" for name in CLASSES]
    bigrams_df = (
        sample_df.select("text", "label")
        .mapInArrow(_extract_bigrams, schema)
        .groupBy("key", "history", "word", "stem")
        .agg(
            *(
                F.count_if(in_class).alias(name)
                for in_class, name in zip(class_filters, CLASSES)
            ),
            *(
                F.count_if(in_class).alias(name)
                for in_class, name in zip(class_filters, _TEXT_COUNT_COLUMNS)
            ),
            *(
                F.count_if(in_class & F.col("new_word")).alias(name)
                for in_class, name in zip(class_filters, first_occurrence_columns)
            ),
        )
    )
    with scratch_tables(sample_df.sparkSession) as save:
        bigrams_df = _apply_discounting(save(bigrams_df), toxic_prior)
        words_df = bigrams_df.groupBy(F.col("word").alias("key"), "stem").agg(
            *(F.count_if(F.col(name) > 0).alias(name) for name in CLASSES),
            *(
                F.sum(occurrence_col).alias(name)
                for occurrence_col, name in zip(
                    first_occurrence_columns, _TEXT_COUNT_COLUMNS
                )
            ),
        )
        words_df = _apply_discounting(save(words_df), toxic_prior)
        stems_df = words_df.groupBy(F.col("stem").alias("key")).agg(
            *(
                F.sum(backoff_col).alias(name)
                for backoff_col, name in zip(_BACKOFF_MASS_COLUMNS, CLASSES)
            ),
            *(
                F.sum(F.when(F.col("telling"), 0).otherwise(F.col(name))).alias(name)
                for name in _TEXT_COUNT_COLUMNS
            ),
        )
        return _collect_model(
            bigrams_df, words_df, _apply_discounting(stems_df, toxic_prior)
        )


def _collect_model(
    bigrams_df: DataFrame, words_df: DataFrame, stems_df: DataFrame
) -> ToxicityModel:
    def sum_columns(names: Iterable[str]) -> Column:
        return sum(map(F.col, names))

    history_totals_df = bigrams_df.groupBy("history").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )
    discounted_probs = [
        (F.col(name) / F.greatest(total_col, F.lit(1))).alias(name)
        for name, total_col in zip(_DISCOUNTED_COUNT_COLUMNS, CLASSES)
    ]
    significant_bigrams = (
        bigrams_df.where("telling")
        .select("history", "key", *_DISCOUNTED_COUNT_COLUMNS)
        .join(history_totals_df, "history")
    )
    significant_bigrams = (
        significant_bigrams.select("key", *discounted_probs, "history")
        .toArrow()
        .sort_by("key")
    )
    aggregations = [(name, "sum") for name in _DISCOUNTED_COUNT_COLUMNS]
    histories = significant_bigrams.group_by("history", use_threads=False).aggregate(
        aggregations
    )

    word_table = _Table.of(
        words_df.select(
            "key", *_DISCOUNTED_COUNT_COLUMNS, sum_columns(_BACKOFF_MASS_COLUMNS)
        ).toArrow()
    )
    stem_table = _Table.of(
        stems_df.select(
            "key",
            *_DISCOUNTED_COUNT_COLUMNS,
            sum_columns(_BACKOFF_MASS_COLUMNS),
            sum_columns(CLASSES),
        ).toArrow()
    )
    word_totals = np.array(
        [total or 0 for total in words_df.agg(*map(F.sum, CLASSES)).first()]
    )
    discounted_totals = word_table.rows[:, :2].sum(axis=0) + stem_table.rows[:, :2].sum(
        axis=0
    )
    return ToxicityModel(
        pairs=_Table.of(significant_bigrams.drop_columns("history")),
        histories=_Table.of(histories.rename_columns({"history": "key"})),
        words=word_table,
        stems=stem_table,
        word_totals=word_totals,
        freed_totals=word_totals - discounted_totals,
    )


def _fit_logistic_calibration(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a univariate logistic regression by Newton's method, with weak L2 regularisation."""
    l2_penalty, num_iterations = 1e-3, 30
    design = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    weights = np.zeros(2)
    for _ in range(num_iterations):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + l2_penalty * weights
        )
    return float(weights[0]), float(weights[1])
