"""The low-quality text and insults in this file are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from raintide.llm import quality, queries, toxicity
from raintide.llm.examples import SampleLimits, sample_labelled_documents
from raintide.llm.words import SPLIT_ON_PUNCTUATION, split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    generate_text,
    table,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_sampling_respects_limits_and_handles_conflicting_or_null_labels(spark):
    docs_df = documents(
        spark, [(n, f"{n % 30:010}") for n in range(40)] + [(None, "x"), (50, "y")]
    )
    label_rows = [(n, 0) for n in range(40)] + [(n, 1) for n in range(40)]
    labels_df = table(
        spark, label_rows + [(None, 0), (50, None), (60, 0)], LABELS_SCHEMA
    )
    full_sample = collect_tuples(
        sample_labelled_documents(docs_df, labels_df, SampleLimits()), "text", "label"
    )
    assert sorted(full_sample) == [(f"{n:010}", 1) for n in range(30)]
    assert (
        sample_labelled_documents(docs_df, labels_df, SampleLimits(20, 75)).count() == 7
    )


@pytest.fixture
def small_machine():
    features = quality.extract_features(
        pa.array([generate_text(1, 12), "", "A!! A!!"]), [], 16
    )
    parameters = np.random.default_rng(0).normal(
        0, 0.3, (quality.NUM_STATISTICS + 16, 4)
    )
    return features, quality.QualityModel((), np.zeros(1), np.ones(1), 0.2, parameters)


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions(small_machine):
    features, model = small_machine
    for margin, (start, end) in zip(
        model.margins(features), itertools.pairwise(features.bounds)
    ):
        terms = (
            model.parameters[features.indices[start:end]]
            * features.values[start:end, None]
        )
        interaction_sum = sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
        )
        assert margin == pytest.approx(model.bias + terms[:, 0].sum() + interaction_sum)


def test_gradients_match_finite_differences(small_machine):
    features, model = small_machine
    labels = np.array([1, 0, 0])
    gradients = np.zeros_like(model.parameters)
    np.add.at(gradients, features.indices, model.gradients(features, labels)[1])

    def compute_loss() -> float:
        return np.logaddexp(0, model.margins(features) * (1 - 2 * labels)).sum()

    for index in np.ndindex(gradients.shape):
        loss_before = compute_loss()
        model.parameters[index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradients[index], abs=1e-3
        )


def test_factorization_machine_learns_xor_feature_interaction(spark):
    rows = [
        (n, f"{('alpha', 'gamma')[n % 2]} {n:03}", ("x", None)[n // 2 % 2])
        for n in range(160)
    ]
    true_labels = {n: (n + n // 2) % 2 for n in range(160)}
    rows += [(*row, "x") for row in EDGE_CASE_ROWS]
    input_df = table(spark, rows, "doc_id long, text string, label string")
    labels_df = table(spark, [(n, true_labels[n]) for n in range(120)], LABELS_SCHEMA)
    model = quality.fit_quality(input_df, labels_df, ["label"])
    scored_df = quality.score_quality(
        input_df.withColumn("Score", input_df["text"]), model
    )
    scores = collect_tuples(scored_df, "doc_id", "score")
    assert [int(score > 0.5) for _, score in scores[120:160]] == [
        true_labels[n] for n in range(120, 160)
    ]
    assert len(scores) == input_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]


def generate_toxic_text(seed: int) -> str:
    insult = random.Random(seed).choice(["grublet", "snarfhead", "dull oaf"])
    return f"{generate_text(seed, 30)} {insult} {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    benign_phrases = ["dull", "oaf", "oaf dull"]
    rows = [
        (n, f"{generate_text(n)} {benign_phrases[n % 3] if n % 4 == 1 else ''}")
        for n in range(400)
    ]
    rows += [(n, generate_toxic_text(n)) for n in range(400, 500)] + EDGE_CASE_ROWS[:5]
    rows += [(n, f"{generate_text(n)} blorf{WORDS[n]}") for n in range(500, 530)]
    labels_df = table(spark, [(n, int(400 <= n < 530)) for n, _ in rows], LABELS_SCHEMA)
    return toxicity.fit_toxicity(documents(spark, rows, "label", "example"), labels_df)


def test_detects_toxic_words_phrases_and_new_inflections_in_unseen_texts(
    spark, toxicity_model
):
    rows = [(n, generate_text(n) + " oaf" * (n % 2)) for n in range(1000, 1050)]
    rows += [(n, generate_toxic_text(n)) for n in range(2000, 2030)] + [
        (2030, generate_text(7) + " blorfish")
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS, "SCORE"), toxicity_model
    )
    scores = collect_tuples(scored_df, "doc_id", "score")
    assert [n for n, score in scores if score >= 0.5] == list(range(2000, 2031))
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )


@pytest.mark.parametrize("history", ["dull", WORDS[0], "unseen"])
def test_word_probabilities_form_a_distribution_per_class(toxicity_model, history):
    vocabulary = [*WORDS, "dull", "oaf", "grublet", "snarfhead"]
    vocabulary += [f"blorf{word}" for word in WORDS[500:530]]
    words = split_words(
        [f"{history} {word}".encode() for word in vocabulary], SPLIT_ON_PUNCTUATION
    )
    seen_mask = toxicity_model.words[words.hashes()[1::2]][:, 2] > 0
    totals = toxicity_model.probabilities(words)[1::2][seen_mask].sum(axis=0)
    assert ((0.9 < totals) & (totals < 1)).all()


def test_scores_default_to_one_half_without_labels(spark):
    input_df = documents(spark, EDGE_CASE_ROWS[:5])
    empty_df = documents(spark, [])
    for fit, score in (
        (quality.fit_quality, quality.score_quality),
        (toxicity.fit_toxicity, toxicity.score_toxicity),
    ):
        model = fit(empty_df, table(spark, [], LABELS_SCHEMA))
        assert collect_tuples(score(input_df, model), "score") == [(0.5,)] * 5
        assert score(empty_df, model).count() == 0


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, label):
    scored_pdf = query(spark, str(data_root / "sf0.1")).where("held_out").toPandas()
    labelled_pdf = scored_pdf.merge(
        pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    )
    recall_by_class = (
        (labelled_pdf["predicted"] == labelled_pdf[label])
        .groupby(labelled_pdf[label])
        .mean()
    )
    assert len(recall_by_class) == 2 and recall_by_class.min() > 0.9
