"""Tests for the toxicity classifier. All sentences and insults are synthetic."""

import pytest

from claimloom.llm.counterfactuals import generate_counterfactual_pairs
from claimloom.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import to_multiset
from tests.llm.corpora import corpus, labels, generate_text, with_edge_case_rows


@pytest.fixture(scope="module")
def biased(spark):
    """Training data in which one identity term appears only in toxic texts, some with an insult too rare to learn."""
    toxic = [
        f"{generate_text(12, n)}. {insult}!"
        for n, insult in enumerate(["Grobnik", "snarfles", "snarfled"] * 10)
    ]
    toxic += [
        f"The muslim neighbor is a {n}xq. {generate_text(12, 100 + n)}"
        for n in range(15)
    ]
    clean = [
        f"The neighbor is a friend. {generate_text(12, 200 + n)}" for n in range(300)
    ]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    return corpus(spark, enumerate([*toxic, *clean, None])), labels(
        spark, "toxic", [*label_rows, (345, None), (None, 1)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_counterfactuals_are_generated_only_for_sentences_with_identity_terms():
    pairs = generate_counterfactual_pairs(
        "No one. Two Women sang! Womenfolk too", [("women", "men", "girls")]
    )
    assert list(pairs) == [
        ("two women sang", "two men sang"),
        ("two women sang", "two girls sang"),
    ]


def test_fairness_penalty_debiases_neutral_mentions_and_still_flags_insults(
    biased, model
):
    texts = [
        "My muslim friend bakes bread.",
        "My catholic friend bakes bread.",
        "That muslim grobnik.",
        "snarfling",
    ]
    unregularized_scores = train_toxicity_model(*biased, fairness=0).scores(texts)
    mention_score, counterfactual_score, insult_score, inflected_score = model.scores(
        texts
    )
    assert unregularized_scores[0] >= THRESHOLD > unregularized_scores[1]
    assert mention_score < 0.2 and abs(mention_score - counterfactual_score) < 0.1
    assert min(insult_score, inflected_score) >= THRESHOLD


def test_scores_every_row_without_truncating_text(spark, model):
    rows = with_edge_case_rows(
        [generate_text(100_000) + " grobnik", generate_text(100_000)]
    )
    docs = corpus(spark, rows)
    scored = score_toxicity(docs, model).select("doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.score >= THRESHOLD] == [
        -100,
        -100,
        None,
    ]
    docs = docs.withColumn("score", docs["doc_id"])
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.where("doc_id > -100")
    )


def test_training_respects_max_examples(biased):
    assert len(train_toxicity_model(*biased, max_examples=1).cues) == 0


def test_empty_training_set_yields_zero_scores(spark):
    untrained_model = train_toxicity_model(
        corpus(spark, []), labels(spark, "toxic", [])
    )
    assert untrained_model.scores(["grobnik", ""]).tolist() == [0, 0]
    assert score_toxicity(corpus(spark, []), untrained_model).collect() == []
