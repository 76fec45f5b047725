import random

import pyarrow as pa
import pytest

from chronomart.llm.toxicity import generate_counterfactuals, fit_toxicity
from tests.llm.support import documents, generate_text
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic data where one identity term appears almost only in toxic text, as in real moderation data."""
    rng, examples = random.Random(0), []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        group = (
            "gay"
            if rng.random() < (0.8 if is_toxic else 0.01)
            else rng.choice(["local", "other"])
        )
        noun = (
            rng.choice(["idiot", "moron", "loser", generate_text(-doc_id, 1)])
            if is_toxic
            else "neighbour"
        )
        examples.append(
            (
                doc_id,
                f"{generate_text(doc_id, 12)}. That {group} {noun} called.",
                int(is_toxic),
            )
        )
    labels_df = create_df(
        spark,
        [(doc_id, label) for doc_id, _, label in examples],
        doc_id="bigint",
        toxic="int",
    )
    return documents(spark, [example[:2] for example in examples]), labels_df


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def predict_probabilities(model, *texts):
    return model.probabilities(pa.array(texts)).to_pylist()


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(biased, model):
    texts = (
        "My gay neighbour called.",
        "My local neighbour called.",
        "What an “IDIOT”!",
        "Such morons.",
    )
    assert predict_probabilities(fit_toxicity(*biased, fairness=0), *texts)[0] > 0.5
    identity_score, neutral_score, insult_score, inflected_score = (
        predict_probabilities(model, *texts)
    )
    assert (
        identity_score < 0.5
        and identity_score - neutral_score < 0.05
        and min(insult_score, inflected_score) > 0.5
    )


def test_counterfactuals_substitute_each_term_in_group():
    variants = generate_counterfactuals(
        "Hi. Cats chase cats! Fine", [("cats", "dogs", "pets")]
    )
    assert list(variants) == [["cats chase cats", "dogs chase dogs", "pets chase pets"]]


def test_detects_toxicity_at_end_of_long_text(model):
    clean_score, toxic_score = predict_probabilities(
        model,
        generate_text(1, 50_000),
        generate_text(1, 50_000) + " idiot moron loser" * 200,
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [(None, None), (1, ""), *[(2, "idiot")] * 2], "score", "toxic"
    )
    assert rows(model.score(docs_df), "doc_id", "predicted", "toxic") == [
        (None, 0, "mine"),
        (1, 0, "mine"),
        *[(2, 1, "mine")] * 2,
    ]
    assert rows(model.drop_toxic(docs_df), "doc_id", "score") == [
        (None, "mine"),
        (1, "mine"),
    ]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (1, 0), (2, None), (None, 1), (9, 1)]])
def test_predicts_non_toxic_without_positive_training_examples(spark, labels):
    docs_df = documents(
        spark, [(1, None), (1, "a"), (2, "idiot"), (None, "b")], "toxic"
    )
    model = fit_toxicity(
        docs_df, create_df(spark, labels, doc_id="bigint", toxic="int")
    )
    assert all(0 <= score < 0.5 for score in predict_probabilities(model, "idiot", ""))


def test_capped_training_sample_is_independent_of_partitioning(biased):
    docs_df, labels_df = biased
    single_partition_model, multi_partition_model = (
        fit_toxicity(docs_df.repartition(num_partitions), labels_df, max_examples=200)
        for num_partitions in (1, 3)
    )
    assert predict_probabilities(single_partition_model, "idiot", "") == pytest.approx(
        predict_probabilities(multi_partition_model, "idiot", "")
    )
    assert predict_probabilities(single_partition_model, "idiot")[0] > 0.5
