"""Tests for toxicity classification on held-out rows and domain mixing to target weights."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import jobs
from paysieve.llm.domains import train_domain_classifier
from paysieve.llm.mixing import DomainMix, MixTargets, fit_mix
from paysieve.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    clean_loss,
    risk_gradients,
    train_toxicity_model,
)
from paysieve.runtime import create_small_dataframe
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import data_folder

# Synthetic stand-ins for toxic terms.
INSULTS = ["grobble", "snarfing", "quux"]


@pytest.mark.parametrize("is_overfitted", [False, True])
def test_gradient_steps_reduce_risk_unless_clean_risk_is_negative(is_overfitted):
    toxic = np.r_[np.full(4, 0.25), np.zeros(10)]
    unlabelled = np.r_[np.zeros(4), np.full(10, 0.1)]
    prior = 0.3
    margins = np.random.default_rng(1).normal(size=14) + 4 * is_overfitted * np.sign(
        toxic - unlabelled
    )

    def objective(x):
        clean_risk = (unlabelled - prior * toxic) @ clean_loss(x)[0]
        assert (clean_risk < 0) == is_overfitted
        return (
            -clean_risk
            if is_overfitted
            else prior * toxic @ clean_loss(-x)[0] + clean_risk
        )

    numerical_gradients = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(14) * 1e-6
    ]
    assert risk_gradients(margins, toxic, unlabelled, prior) == pytest.approx(
        numerical_gradients, abs=1e-8
    )


def test_flags_unlabelled_toxic_texts_without_false_positives(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 40, 300)} {INSULTS[doc_id % 3] * (doc_id % 5 == 0)}.",
        )
        for doc_id in range(1000)
    ]
    rows += [rows[0], (None, "snarfing"), (2000, None), (2001, "")]
    positives_df = create_small_dataframe(
        spark,
        [(doc_id,) for doc_id in [*range(0, 500, 5), 0, None, 7777]],
        "doc_id bigint",
    )
    model = train_toxicity_model(
        make_documents_df(spark, rows),
        positives_df,
        0.2,
        TrainingSettings(max_unlabelled=800),
    )
    long_text = random_text(1, 200_000, 300)
    test_df = make_documents_df(
        spark, [*rows, (3000, long_text), (3001, f"{long_text} Grobble!")]
    )
    flagged_df = test_df.filter(model.score("text") >= 0.5)
    assert {doc_id for (doc_id,) in collect_multiset(flagged_df, "doc_id")} == {
        *range(0, 1000, 5),
        None,
        3001,
    }


def test_scores_equal_prior_without_training_data(spark):
    model = train_toxicity_model(
        make_documents_df(spark, []), make_documents_df(spark, []), 0.2
    )
    scores = (
        make_documents_df(spark, [(1, None), (2, "any text")])
        .select(model.score("text"))
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx([0.2, 0.2])


def test_predicts_held_out_labels_without_leakage(spark):
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    model = jobs.train_toxicity_from_labels(documents_df, labels_df)
    flipped_model = jobs.train_toxicity_from_labels(
        documents_df.repartition(5), flipped_df
    )
    assert np.array_equal(model.weights, flipped_model.weights)
    held_out_df = documents_df.join(labels_df, "doc_id").filter(jobs.is_held_out())
    confusion_matrix = collect_multiset(
        held_out_df.withColumn("flagged", model.score("text") >= 0.5),
        "toxic",
        "flagged",
    )
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[0, True]
    )
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )


@pytest.mark.parametrize(
    ("edits", "toxic"), [(0, 0), (1, 1)], ids=["exact clean", "near toxic"]
)
def test_held_out_recall_is_robust_to_heavily_duplicated_text(spark, edits, toxic):
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labelled_df = documents_df.join(labels_df, "doc_id")
    text = (
        labelled_df.filter(f"toxic = {toxic} AND size(split(text, ' ')) >= 600")
        .orderBy("doc_id")
        .first()
        .text
    )
    duplicates_df = make_documents_df(
        spark,
        [
            (-i, replace_random_words(text, i, edits))
            for i in range(1, documents_df.count() // 2 + 1)
        ],
    )
    model = jobs.train_toxicity_from_labels(
        documents_df.select("doc_id", "text").union(
            duplicates_df.select("doc_id", "text")
        ),
        labels_df.select("doc_id", "toxic").union(
            duplicates_df.select("doc_id", F.lit(toxic))
        ),
    )
    held_out_df = labelled_df.filter(jobs.is_held_out())
    confusion_matrix = collect_multiset(
        held_out_df.withColumn("flagged", model.score("text") >= 0.5),
        "toxic",
        "flagged",
    )
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[0, True]
    )
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )


def test_training_sample_excludes_duplicates(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 120, 300)} {INSULTS[doc_id % 3] * (doc_id % 5 == 0)}",
        )
        for doc_id in range(400)
    ] + [(400, "")]
    duplicates = [
        (
            doc_id,
            [rows[0][1], replace_random_words(rows[1][1], doc_id, 1), None][doc_id % 3],
        )
        for doc_id in range(1000, 7000)
    ]
    positives_df = create_small_dataframe(
        spark,
        [(doc_id,) for doc_id in [*range(0, 400, 5), *range(1002, 7000, 3)]],
        "doc_id bigint",
    )
    corpora = (rows, rows + duplicates)
    settings = TrainingSettings(max_toxic=70, max_unlabelled=350)
    baseline, with_duplicates = (
        train_toxicity_model(
            make_documents_df(spark, corpus), positives_df, 0.2, settings
        )
        for corpus in corpora
    )
    assert baseline.weights.any()
    assert np.array_equal(baseline.keys, with_duplicates.keys) and np.array_equal(
        baseline.weights, with_duplicates.weights
    )


def test_model_uses_all_informative_features(spark):
    # Synthetic toxic terms: 1,200 that always co-occur, plus one with a weaker signal than any of them.
    cooccurring_terms = " ".join(f"{i:03x}" for i in range(1200))
    suffixes = [cooccurring_terms] * 60 + [INSULTS[2]] * 30 + [""] * 510
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, f"{random_text(doc_id, 300, 50)} {suffix}")
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    model = train_toxicity_model(documents_df, documents_df.filter("doc_id < 90"), 0.15)
    assert {
        doc_id
        for (doc_id,) in collect_multiset(
            documents_df.filter(model.score("text") >= 0.5), "doc_id"
        )
    } == set(range(90))


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 20, 300)} {INSULTS[doc_id % 3] * (doc_id % 5 == 0)}",
        )
        for doc_id in range(600)
    ]
    documents_df = make_documents_df(spark, rows)
    settings = TrainingSettings(steps=12, rate=1.0)
    train_args = (
        documents_df,
        documents_df.filter("doc_id % 5 = 0"),
        0.3,
        settings,
        documents_df.selectExpr("doc_id", "doc_id AS group"),
    )
    driver_model = train_toxicity_model(*train_args)
    monkeypatch.setattr("paysieve.llm.toxicity.COLLECTED_CELLS", 0)
    monkeypatch.delattr("paysieve.llm.toxicity._collected_gradient")
    distributed_model = train_toxicity_model(*train_args)
    assert driver_model.weights.any() and np.array_equal(
        distributed_model.keys, driver_model.keys
    )
    assert [*distributed_model.weights, distributed_model.bias] == pytest.approx(
        [*driver_model.weights, driver_model.bias]
    )


ALPHABETS = {"common": "abcdefgh", "middle": "ijklmnop", "rare": "qrstuvwx"}


def random_domain_text(seed, *domains):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[rng.choice(domains)], k=5))
        for _ in range(rng.randrange(20, 60))
    )


@pytest.fixture(scope="module")
def mixed_corpus(spark):
    domain_groups = (
        [("common",)] * 14
        + [("middle",)] * 3
        + [("rare",), ("common", "rare"), ("common", "middle")]
    )
    rows = [
        (doc_id, random_domain_text(doc_id, *domain_groups[doc_id % 20]))
        for doc_id in range(4000)
    ]
    labels = [
        (doc_id, random.Random(doc_id).choice(domain_groups[doc_id % 20]))
        for doc_id in range(1000)
    ] + [(1, None), (None, "x")]
    corpus_df = make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (None, rows[1][1]),
            (5000, None),
            (5001, ""),
            (5002, "ab " * 2000),
        ],
    )
    return corpus_df, train_domain_classifier(
        corpus_df, create_small_dataframe(spark, labels, "doc_id bigint, domain string")
    )


def test_expected_and_sampled_token_counts_match_targets(mixed_corpus):
    corpus_df, classifier = mixed_corpus
    weights = {"common": 0.4, "middle": 0.4, "rare": 0.2}
    mix = fit_mix(corpus_df, classifier, MixTargets(weights, budget=0.8))
    plan = mix.plan(corpus_df).collect()
    token_budget = 0.8 * sum(row.n_tokens for row in plan)
    for domain, weight in weights.items():
        token_shares = (
            np.array([row.n_tokens * row.posterior[domain] for row in plan])
            / token_budget
        )
        assert token_shares @ [row.rate for row in plan] == pytest.approx(
            weight, abs=1e-3
        )
        assert token_shares @ [row.copies for row in plan] == pytest.approx(
            weight, abs=0.03
        )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)
    unlabelled_rows = [row for row in plan if row.doc_id in range(1000, 4000)]
    assert all(
        row.posterior["middle"] > 0.5
        for row in unlabelled_rows
        if row.doc_id % 20 == 15
    )
    assert (
        0.3
        < np.mean(
            [row.posterior["rare"] for row in unlabelled_rows if row.doc_id % 20 == 18]
        )
        < 0.7
    )

    sampled_df = mix.draw(corpus_df)
    assert sampled_df.columns == corpus_df.columns
    assert sampled_df.count() == sum(row.copies for row in plan)


def test_infeasible_targets_are_approximated_with_warning(mixed_corpus, caplog):
    mix = fit_mix(*mixed_corpus, MixTargets({"rare": 1.0}, max_steps=4))
    assert "instead of" in caplog.text
    assert (
        np.abs(mix.expected - mix.wanted).sum()
        < np.abs(mix.available * mix.schedule.start - mix.wanted).sum() / 2
    )


def test_low_resource_domain_is_capped_without_reducing_token_budget():
    targets = MixTargets({"a": 2, "b": 1, "c": 1}, budget=0.5, max_rate=2)
    assert targets.tokens(
        ("a", "b", "c", "d"), np.array([500.0, 95.0, 10.0, 35.0])
    ) == pytest.approx([200, 100, 20, 0])


@pytest.mark.parametrize("weights", [{"other": 1.0}, {"a": -1.0, "b": 2.0}, {"a": 0.0}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixTargets(weights).tokens(("a", "b"), np.array([5.0, 7.0]))


def test_toxicity_model_save_and_load_preserves_scores(spark, tmp_path):
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, f"{random_text(doc_id, 20, 300)} {INSULTS[0] * (doc_id % 5 == 0)}")
            for doc_id in range(300)
        ],
    )
    model = train_toxicity_model(
        documents_df, documents_df.filter("doc_id % 10 = 0"), 0.2
    )
    path = f"{tmp_path}/toxicity.json"
    model.save(spark, path)
    scores = documents_df.select(
        model.score("text"), ToxicityModel.load(spark, path).score("text")
    ).collect()
    assert all(before == after for before, after in scores)
    assert sum(after >= 0.5 for _, after in scores) == 60


def test_mix_save_and_load_preserves_sampling_plan(spark, mixed_corpus, tmp_path):
    corpus_df = mixed_corpus[0]
    path = f"{tmp_path}/mix.json"
    mix = fit_mix(*mixed_corpus, MixTargets(max_steps=3))
    mix.save(spark, path)
    before, after = (
        collect_multiset(domain_mix.plan(corpus_df), "doc_id", "rate", "copies")
        for domain_mix in (mix, DomainMix.load(spark, path))
    )
    assert mix.schedule.steps and before == after
