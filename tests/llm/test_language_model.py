import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from raintide.llm import queries, result_sql
from raintide.llm.automaton import END_TOKEN, BackoffAutomaton, NgramTrie, Smoothing
from raintide.llm.language_model import score_corpus
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_duckdb,
    documents,
    generate_text,
    collect_tuples,
)


class RecursiveReferenceModel:
    """Reference n-gram model that evaluates the interpolation formula recursively per token."""

    def __init__(self, texts: list[list], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.followed = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
            self.followed.update(ngram[start:-1] for start in range(len(ngram)))

    def ngrams(self, words: list) -> list[tuple]:
        padded = (END_TOKEN, *words, END_TOKEN)
        order = self.smoothing.order
        return [padded[max(end - order, 0) : end] for end in range(2, len(padded) + 1)]

    def chance(self, ngram: tuple) -> float:
        context_count = self.followed[ngram[:-1]]
        if len(ngram) == 1:
            return max(self.counts[ngram], 1) / (context_count + 1)
        backoff = self.smoothing.backoff(context_count)
        return (1 - backoff) * self.counts[ngram] / max(
            context_count, 1
        ) + backoff * self.chance(ngram[1:])

    def logs(self, words: list) -> list[float]:
        return [math.log10(self.chance(ngram)) for ngram in self.ngrams(words)]


def score_with_automaton(
    train_texts: list[list], eval_texts: list[list], smoothing: Smoothing
) -> np.ndarray:
    tokens = np.array(
        [token for text in train_texts + eval_texts for token in (*text, END_TOKEN)]
    )
    train_mask = np.arange(len(tokens)) < sum(len(text) + 1 for text in train_texts)
    trie = NgramTrie.of(tokens, train_mask, smoothing.order)
    totals = np.append(train_mask.sum(), trie.counts[1:]).astype(float)
    return BackoffAutomaton(trie, totals, smoothing).walk(tokens)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_matches_recursive_reference_model(order):
    rng = np.random.default_rng(order)
    train_texts = [rng.integers(1, 6, n % 40).tolist() for n in range(60)]
    eval_texts = [rng.integers(1, 8, n).tolist() for n in (0, 1, 2, 700)]
    model = RecursiveReferenceModel(train_texts, Smoothing(order))
    expected = [
        log_prob for text in train_texts + eval_texts for log_prob in model.logs(text)
    ]
    assert score_with_automaton(
        train_texts, eval_texts, Smoothing(order)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("history", [[], [1], [1, 2], [3, 3], [4, 1]])
def test_next_token_probabilities_sum_to_one(history):
    train_texts = [[1, 2, 3], [1, 2, 1, 2], [], [3, 1]]
    oov_token = 4
    position = sum(len(text) + 1 for text in train_texts) + len(history)
    suffixes = [[], [1], [2], [3], [oov_token]]
    log_probs = [
        score_with_automaton(train_texts, [history + suffix, [oov_token]], Smoothing())[
            position
        ]
        for suffix in suffixes
    ]
    assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_aggregates_counts_across_blocks_with_edge_case_rows(spark):
    rows = [(n, generate_text(n % 40)) for n in range(60)] + EDGE_CASE_ROWS
    tokenized_rows = [(n, (text or "").encode().lower().split()) for n, text in rows]
    model = RecursiveReferenceModel(
        [words for n, words in tokenized_rows if n and n % 4], Smoothing()
    )
    total_tokens = model.followed[()]
    vocab_size = sum(len(ngram) == 1 for ngram in model.counts)

    def build_expected_row(doc_id, words):
        counts = [model.counts[token,] for token in (*words, END_TOKEN)]
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for c in counts
        )
        num_known = sum(c > 0 for c in counts)
        trained_on = bool(doc_id and doc_id % 4)
        return (
            doc_id or -1,
            trained_on,
            len(counts),
            num_known,
            total_tokens,
            base_score,
            sum(model.logs(words)),
        )

    input_df = documents(spark, rows, "score", "row", "trained_on").repartition(5)
    result = score_corpus(input_df, F.col("doc_id") % 4 != 0, block_bytes=1)
    actual = sorted((doc_id or -1, *rest) for doc_id, *rest in collect_tuples(result))
    assert np.array(actual) == pytest.approx(
        np.array(sorted(build_expected_row(*row) for row in tokenized_rows)), 1e-9
    )


def test_handles_empty_corpus_or_training_set(spark):
    assert score_corpus(documents(spark, []), F.lit(True)).count() == 0
    untrained_df = score_corpus(documents(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert (
        collect_tuples(untrained_df, "n_known", "train_tokens", "score")
        == [(0, 0, 0.0)] * 2
    )


def test_query_matches_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, data_root
):
    connection = connect_duckdb(data_root / "sf0.001")
    ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))

    result = queries.language_model_scores(spark, str(data_root / "sf0.001")).toArrow()
    expected = connection.sql(result_sql.UNIGRAM_BASELINE).to_arrow_table()
    assert_tables_equal(result.drop_columns("score"), expected)
    held_out_totals = result.filter(result["held_out"]).to_pandas().sum()
    assert held_out_totals["base_score"] < held_out_totals["score"] < 0
