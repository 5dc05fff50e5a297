"""Text quality classifier based on a factorisation machine (Rendle, 2010).

A document's features are its hashed words, structural statistics and hashed metadata. Each feature
i has a weight w and a latent vector v, and pairwise interactions are the dot products of those
vectors. The pairs are never enumerated, since

    sum over i < j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.llm.arrays import (
    sizes_to_offsets,
    count_pairs,
    gather_list_indices,
    run_start_mask,
    window_hashes,
)
from raintide.llm.examples import SampleLimits, sample_labelled_documents, sigmoid
from raintide.llm.tasks import append_columns, broadcast_model
from raintide.llm.words import (
    SPLIT_ON_PUNCTUATION,
    WordBatch,
    as_bytes,
    hash_words,
    split_words,
)

# Features 0 to 15 are byte, line and word statistics; the hashed features follow.
NUM_STATISTICS = 16

# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "".join(char for char in string.punctuation if char not in ".,;:!?"),
)
_CLASS_OF_BYTE = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES) if chr(byte) in members), 255)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

# Statistics are converted to z-scores using the training sample, then clipped to this magnitude.
_MAX_Z_SCORE = 4.0
_MIN_STDDEV = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and AdaGrad hyperparameters."""

    buckets: int = 2**17
    rank: int = 8
    steps: int = 600
    examples_per_step: int = 32
    learning_rate: float = 0.3
    weight_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class Features:
    """Sparse feature matrix in CSR format. Each row starts with its statistics, so none is empty."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        """Return the rows at the given indices."""
        _, positions = gather_list_indices(self.bounds, rows)
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return Features(
            sizes_to_offsets(sizes), self.indices[positions], self.values[positions]
        )

    def statistic_places(self) -> np.ndarray:
        """Return the positions of the statistics in ``values``, with one row per document."""
        return self.bounds[:-1, None] + np.arange(NUM_STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. Its size depends on buckets and rank, not on the corpus.

    Attributes:
        metadata: The names of the categorical feature columns.
        centre, deviation: The mean and standard deviation of each statistic in the sample.
        parameters: One row per feature: its linear weight followed by its latent vector.
    """

    metadata: tuple[str, ...]
    centre: np.ndarray
    deviation: np.ndarray
    bias: float
    parameters: np.ndarray

    def standardised(self, features: Features) -> Features:
        """Return the features with the statistics scaled to about the norm of the word features."""
        positions = features.statistic_places()
        values = features.values.copy()
        z_scores = (values[positions] - self.centre) / self.deviation
        values[positions] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) / np.sqrt(
            NUM_STATISTICS
        )
        return replace(features, values=values)

    def margins(self, features: Features) -> np.ndarray:
        """Return the log-odds of label 1 for standardised features."""
        return self._forward(features)[0]

    def gradients(
        self, features: Features, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the logistic loss gradients for the bias and for each sparse entry's parameters."""
        margins, terms, sums = self._forward(features)
        errors = sigmoid(margins) - labels
        sizes = np.diff(features.bounds)
        grads = np.repeat(sums, sizes, axis=0) - terms
        grads[:, 0] = 1
        return (
            errors.sum(),
            grads * (np.repeat(errors, sizes) * features.values)[:, None],
        )

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = features.bounds[:-1]
        terms = self.parameters[features.indices] * features.values[:, None]
        sums = np.add.reduceat(terms, starts)
        square_of_sum = np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:])
        sum_of_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
        )
        return (
            self.bias + sums[:, 0] + (square_of_sum - sum_of_squares) / 2,
            terms,
            sums,
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    bound: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the quality model on a sample of the labelled documents.

    ``labels`` has columns ``(doc_id, label)``, where 1 means high quality. ``metadata`` lists the
    categorical columns, in which null is its own category. Features are extracted on the executors,
    and only those of the sample are collected to the driver. Null labels and IDs are skipped. If
    there are no training examples, the model scores every text 0.5.
    """

    def featurise_batch(texts: pa.Array, *categories: pa.Array) -> list:
        features = extract_features(texts, categories, training.buckets)
        offsets = features.bounds.astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, a)
            for a in (features.indices, features.values)
        ]

    aliases = [f"category_{i}" for i in range(len(metadata))]
    categories = (
        F.col(f"`{name}`").alias(alias) for name, alias in zip(metadata, aliases)
    )
    sample = sample_labelled_documents(
        documents.select("doc_id", "text", *categories), labels, bound
    )
    table = (
        append_columns(
            sample,
            _input_schema(aliases),
            featurise_batch,
            "indices array<int>, x array<float>",
        )
        .select("example", "label", "indices", "x")
        .toArrow()
        .sort_by("example")
    )
    indices = table["indices"].combine_chunks()
    values = table["x"].combine_chunks()
    features = Features(
        sizes_to_offsets(indices.value_lengths().to_numpy()),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return _fit(features, table["label"].to_numpy(), tuple(metadata), training)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality.

    The score uses the full text and the metadata. A null text is treated as empty. Rows are scored
    independently, so identical rows get identical scores.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def score_batch(texts: pa.Array, *categories: pa.Array) -> list:
        local_model = model_broadcast.value
        features = extract_features(
            texts, categories, len(local_model.parameters) - NUM_STATISTICS
        )
        return [sigmoid(local_model.margins(local_model.standardised(features)))]

    return append_columns(
        documents, _input_schema(model.metadata), score_batch, "score double"
    )


def extract_features(
    texts: pa.Array, categories: Sequence[pa.Array], num_buckets: int
) -> Features:
    """Extract the statistics, hashed categories and hashed words of each text.

    A word feature's value is the square root of its relative frequency in the text.
    """
    text_bytes = as_bytes(texts)
    rows = np.arange(len(texts))
    words = split_words(text_bytes, SPLIT_ON_PUNCTUATION)
    hashes = words.hashes()

    def to_feature_indices(hash_values: np.ndarray) -> np.ndarray:
        return NUM_STATISTICS + (hash_values % np.uint64(num_buckets)).astype(np.int64)

    doc_indices, word_features, counts = count_pairs(
        words.owners, to_feature_indices(hashes)
    )
    term_freqs = counts / words.counts[doc_indices]
    layout = np.array([_layout_statistics(text) for text in text_bytes])
    statistics = np.column_stack(
        [layout, *_word_statistics(words, hashes, doc_indices, term_freqs)]
    )

    entries = [
        (
            rows.repeat(NUM_STATISTICS),
            np.tile(range(NUM_STATISTICS), len(rows)),
            statistics.ravel(),
        )
    ]
    for column_index, values in enumerate(categories):
        category_hashes = hash_words(
            repr((column_index, value)).encode() for value in values.to_pylist()
        )
        entries.append(
            (
                rows,
                to_feature_indices(category_hashes),
                np.full(len(rows), NUM_STATISTICS**-0.5),
            )
        )
    entries.append((doc_indices, word_features, np.sqrt(term_freqs)))

    doc_indices, indices, values = map(np.concatenate, zip(*entries))
    order = np.argsort(doc_indices, kind="stable")
    offsets = sizes_to_offsets(np.bincount(doc_indices))
    return Features(
        offsets, indices[order].astype(np.int32), values[order].astype(np.float32)
    )


def _input_schema(metadata: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in ("text", *metadata))


def _layout_statistics(text: bytes) -> list[float]:
    """Return the fractions of bytes in each class, duplicate lines and sentence-ending lines."""
    classes = text.translate(_CLASS_OF_BYTE)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    line_count = max(len(lines), 1)
    return [
        *(
            classes.count(class_id) / max(len(text), 1)
            for class_id in range(len(_BYTE_CLASSES))
        ),
        (len(lines) - len(set(lines))) / line_count,
        sum(line[-1] in b'.?"' for line in lines) / line_count,
    ]


def _word_statistics(
    words: WordBatch,
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> list[np.ndarray]:
    """Compute word count, word length and repetition statistics for each document.

    ``term_freqs[i]`` is the relative frequency of a distinct word in document ``doc_indices[i]``.
    """
    num_docs = len(words.counts)
    word_counts = np.maximum(words.counts, 1)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, num_docs) / word_counts

    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    trigram_hashes = (window_hashes(hashes, trigram_starts, 3) >> np.uint64(33)).astype(
        np.int64
    )
    trigram_doc_indices, _, trigram_counts = count_pairs(
        words.owners[trigram_starts], trigram_hashes
    )
    return [
        np.log1p(words.counts),
        np.log1p(mean_per_word(words.owners, words.sizes)),
        mean_per_word(words.owners[words.sizes <= _SHORT_WORD_BYTES]),
        mean_per_word(doc_indices),
        np.bincount(
            doc_indices,
            term_freqs * (term_freqs - 1 / word_counts[doc_indices]),
            num_docs,
        ),
        mean_per_word(
            words.owners[
                bigram_starts[words.ids[bigram_starts] == words.ids[bigram_starts + 1]]
            ]
        ),
        mean_per_word(trigram_doc_indices, trigram_counts - 1),
    ]


def _fit(
    features: Features,
    labels: np.ndarray,
    metadata: tuple[str, ...],
    training: TrainingConfig,
) -> QualityModel:
    parameters = np.zeros((NUM_STATISTICS + training.buckets, 1 + training.rank))
    if not len(labels):
        return QualityModel(
            metadata, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS), 0.0, parameters
        )

    rng = np.random.default_rng(training.seed)
    seen_indices = np.flatnonzero(np.bincount(features.indices))
    parameters[seen_indices, 1:] = rng.normal(
        0, 0.01, (len(seen_indices), training.rank)
    )
    statistics = features.values[features.statistic_places()].astype(float)
    stddev = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = QualityModel(metadata, statistics.mean(axis=0), stddev, prior, parameters)
    features = model.standardised(features)

    # Initialise the AdaGrad accumulators to 1 to keep the first updates for rare words small.
    grad_sq_sums = np.ones_like(parameters)
    bias_grad_sq_sum = 1.0
    for _ in range(training.steps):
        rows = rng.integers(len(labels), size=training.examples_per_step)
        batch = features.take(rows)
        bias_grad, entry_grads = model.gradients(batch, labels[rows])

        order = np.argsort(batch.indices, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(batch.indices[order]))
        active_indices = batch.indices[order][run_starts]
        grads = np.add.reduceat(entry_grads[order], run_starts)
        grads += training.weight_decay * parameters[active_indices]
        grad_sq_sums[active_indices] += grads**2
        parameters[active_indices] -= (
            training.learning_rate * grads / np.sqrt(grad_sq_sums[active_indices])
        )

        bias_grad_sq_sum += bias_grad**2
        bias = model.bias - training.learning_rate * bias_grad / np.sqrt(
            bias_grad_sq_sum
        )
        model = replace(model, bias=float(bias))
    return model
