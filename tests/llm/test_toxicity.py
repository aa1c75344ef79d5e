"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out labels.

The toxic terms in these tests are synthetic.
"""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gridorders.llm.pu_learning import (
    SparseRows,
    estimate_prior,
    fit_non_negative_pu,
    negative_risk,
    risk_gradient,
    sigmoid,
)
from gridorders.llm.queries import (
    held_out,
    read_table,
    train_toxicity_model,
    toxicity_scores,
)
from gridorders.llm.toxicity import (
    score_toxicity,
    train_toxicity,
    remove_toxic_documents,
)
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def generate_toxic_text(rng, num_words):
    words = generate_text(rng, num_words).split()
    for position in rng.sample(range(num_words), 2 + num_words // 50):
        words[position] = rng.choice(["Grumpf", "snarl", "blörg"]) + generate_text(
            rng, 1
        )
    return " ".join(words)


def test_prior_corrects_for_unlabelled_positives():
    # Feature 0 identifies the 300 positives, of which only 30 are labelled.
    features = SparseRows(1000, np.arange(300), np.zeros(300, int), np.ones(300))
    weights, bias = fit_non_negative_pu(
        features, 1, np.arange(1000) < 30, np.ones(1000, bool), 0.3
    )
    assert sigmoid(weights[0] + bias) > 0.9 and sigmoid(bias) < 0.1


def test_risk_stays_non_negative_when_model_can_overfit_positives():
    features = SparseRows(1000, np.arange(30), np.arange(30), np.ones(30))
    labelled = np.arange(1000) < 30
    weights, bias = fit_non_negative_pu(features, 30, labelled, ~labelled, 0.3)
    assert (
        negative_risk(features.times(weights) + bias, labelled, ~labelled, 0.3) > -0.01
    )


@pytest.mark.parametrize(("lift", "overfitted"), [(0, False), (30, True)])
def test_risk_gradient_matches_finite_differences(lift, overfitted):
    rng = np.random.default_rng(2)
    labelled = np.arange(60) < 10
    dense = np.column_stack(
        [labelled, rng.random((60, 5)) * (rng.random((60, 5)) < 0.4)]
    )
    weights = np.append(lift, rng.normal(size=5))

    def objective(weights):
        odds = np.exp(dense @ weights)
        neg_risk = (
            np.log1p(odds[~labelled]).mean() - 0.3 * np.log1p(odds[labelled]).mean()
        )
        assert (neg_risk < 0) == overfitted
        pos_risk = 0.3 * np.log1p(1 / odds[labelled]).mean()
        return -neg_risk if overfitted else pos_risk + neg_risk

    sparse = SparseRows(60, *dense.nonzero(), dense[dense.nonzero()])
    gradient = sparse.transposed_times(
        risk_gradient(sparse.times(weights), labelled, ~labelled, 0.3), 6
    )
    deltas = [
        objective(weights + step) - objective(weights - step)
        for step in np.eye(6) * 1e-5
    ]
    assert gradient == pytest.approx(np.array(deltas) / 2e-5, abs=1e-7)


def test_retains_most_clean_documents_when_prior_is_3x_too_high(spark, chance):
    rows = [
        (i, generate_toxic_text(chance, 80) if i < 40 else generate_text(chance, 80))
        for i in range(400)
    ]
    model = train_toxicity(
        documents(spark, rows), documents(spark, rows[:25]), prior=0.3
    )
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            remove_toxic_documents(documents(spark, rows), model), "doc_id"
        )
    }
    assert min(retained_ids) >= 40 and len(retained_ids) > 0.8 * 360


@pytest.mark.parametrize("prior", [0.02, 0.3])
def test_estimates_prior_from_positive_only_score_range(prior):
    rng = np.random.default_rng(1)
    labelled = np.arange(22_000) < 2000
    scores = rng.normal(4 * (labelled | (rng.random(22_000) < prior)))
    assert estimate_prior(scores, labelled, ~labelled) == pytest.approx(
        prior, abs=0.015
    )
    assert estimate_prior(np.zeros(22_000), labelled, ~labelled) == 0


def test_removes_unlabelled_toxic_documents_and_retains_clean_ones(spark, chance):
    toxic_rows = [
        (i, generate_toxic_text(chance, chance.randint(40, 400)))
        for i in range(5000, 5120)
    ]
    clean_rows = generate_edge_case_rows(chance, 700)
    corpus_df = documents(spark, toxic_rows + clean_rows)
    positives_df = documents(
        spark, [*toxic_rows[:40], *toxic_rows[:5], (None, None), (-99, "unknown id")]
    )
    model = train_toxicity(corpus_df, positives_df, prior=0.14, max_unlabelled=600)
    assert collect_sorted_tuples(
        remove_toxic_documents(corpus_df, model), "doc_id", "text"
    ) == sort_rows(clean_rows)

    text_with_toxic_suffix = generate_text(chance, 3000) + " snarlba" * 100
    scores = dict(
        collect_sorted_tuples(
            score_toxicity(
                documents(spark, [(1, None), (2, ""), (3, text_with_toxic_suffix)]),
                model,
            )
        )
    )
    assert 0 < scores[1] == scores[2] < 0.5 < scores[3] <= 1


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(
            scored_df.filter("held_out").groupBy("toxic").avg("predicted")
        )
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_held_out_accuracy_with_balanced_labels(spark, data_dir):
    corpus_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", t) for t in ("documents", "labels")
    )
    model = train_toxicity_model(
        corpus_df, labels_df.filter("toxic = 1 OR doc_id % 8 = 0")
    )
    scored_df = score_toxicity(corpus_df.filter(held_out()), model).join(
        labels_df, "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(
            scored_df.groupBy("toxic").agg(expr("avg(int(score >= 0.5))"))
        )
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_model_is_independent_of_clean_label_count(spark, data_dir):
    corpus_df, labels_df = (
        read_table(spark, data_dir / "sf0.001", t) for t in ("documents", "labels")
    )
    toxic_df, clean_df = (
        labels_df.filter(~held_out()).filter(f"toxic = {label}") for label in (1, 0)
    )
    counts = 0, 1, *(ratio * toxic_df.count() for ratio in (1, 2, 4))
    models = [
        train_toxicity_model(corpus_df, toxic_df.union(clean_df.limit(count)))
        for count in counts
    ]
    assert models[0].features
    assert (
        len({(model.features, model.weights.tobytes(), model.bias) for model in models})
        == 1
    )


def test_training_raises_when_model_rejects_labelled_negatives(spark, chance):
    rows = [
        (i, generate_toxic_text(chance, 60) if i < 10 else generate_text(chance, 60))
        for i in range(60)
    ]
    corpus_df, positives_df, negatives_df = (
        documents(spark, subset) for subset in (rows, rows[:10], rows[40:])
    )
    with pytest.raises(ValueError, match="rejects 20 of 20"):
        train_toxicity(corpus_df, positives_df, prior=0.9, cleared=negatives_df)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    corpus_df, labels_df = (
        read_table(spark, data_dir / "sf0.001", t) for t in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(held_out().cast("int"))
    )
    baseline = train_toxicity_model(corpus_df, labels_df)
    retrained = train_toxicity_model(corpus_df.repartition(3), flipped_df)
    assert baseline.features == retrained.features and np.array_equal(
        baseline.weights, retrained.weights
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None), (3, "other words")]]
)
def test_retains_all_documents_with_too_few_labels_to_estimate_prior(spark, rows):
    model = train_toxicity(documents(spark, rows), documents(spark, rows[:1]))
    assert remove_toxic_documents(documents(spark, rows), model).count() == len(rows)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_default_to_prior_without_labelled_positives(spark, rows):
    model = train_toxicity(documents(spark, rows), documents(spark, []), prior=0.2)
    scores = collect_sorted_tuples(score_toxicity(documents(spark, rows), model))
    assert scores == [(doc_id, pytest.approx(0.2)) for doc_id, _ in rows]
