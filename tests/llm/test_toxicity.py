"""The insults in this module are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aerotally.llm import convnet
from aerotally.llm.convnet import ConvNet
from aerotally.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    classify_toxicity,
)
from tests.llm.support import make_documents_df, random_text, table
from tests.support import rows

SMALL_MODEL = ConvNet(table_rows=1 << 16, steps=300)
INSULTS = ["grobble", "snarx", "fludd"]


def random_toxic_text(rng, length):
    return f"{random_text(rng, length)} {rng.choice(INSULTS).upper()}! {random_text(rng, 5)}"


def test_classifies_unlabelled_documents_using_full_text(spark):
    rng = random.Random(1)
    texts = [
        random_toxic_text(rng, 40) if doc_id % 4 == 0 else random_text(rng, 45)
        for doc_id in range(900)
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] * 2 + [(1, None)],
        "doc_id long, toxic int",
    )
    edge_cases = [
        (900, random_toxic_text(rng, 100_000)),
        (901, None),
        (902, ""),
        (903, texts[1]),
        (903, texts[1]),
        (None, texts[0]),
    ]
    predictions = rows(
        classify_toxicity(
            make_documents_df(spark, [*texts, *edge_cases]), labels_df, SMALL_MODEL
        ),
        "doc_id",
        "score",
        "rejected",
    )
    assert (
        np.mean(
            [
                rejected == (doc_id % 4 == 0)
                for doc_id, _, rejected in predictions[600:900]
            ]
        )
        > 0.98
    )
    assert [rejected for *_, rejected in predictions[900:]] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert predictions[901][1] == pytest.approx(predictions[902][1])
    assert all(0 <= score <= 1 for _, score, _ in predictions)


def test_wide_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(1200) % 2
    texts = [
        f"{random_text(rng, 2)} {'you grobble' if label else 'grobble you'} {random_text(rng, 2)}"
        for label in labels
    ]
    weights = SMALL_MODEL.fit(
        SMALL_MODEL.encode(pa.array(texts[:900])).each(), labels[:900]
    )
    assert (
        np.mean(
            (
                SMALL_MODEL.predict(weights, SMALL_MODEL.encode(pa.array(texts[900:])))
                > 0.5
            )
            == labels[900:]
        )
        > 0.95
    )


@pytest.fixture
def untrained():
    network = ConvNet(table_rows=64, steps=0)
    rng = np.random.default_rng(3)
    encoded_texts = network.encode(
        pa.array([random_text(random.Random(size), size) for size in (0, 1, 7, 30)])
    )
    weights = network.fit(encoded_texts.each(), np.array([0, 1, 0, 1]))
    weights = {name: values.astype(np.float64) for name, values in weights.items()}
    weights["table"][1:] = rng.normal(0, 0.3, weights["table"][1:].shape)
    weights["bias"] += 0.1
    return network, weights, encoded_texts


def test_gradients_match_finite_differences(untrained):
    network, weights, encoded_texts = untrained
    labels = np.array([0, 1, 0, 1])
    gradients, embedding_indices = network.gradients(weights, encoded_texts, labels)
    dense_gradient = np.zeros_like(weights["table"])
    np.add.at(dense_gradient, embedding_indices, gradients["table"])
    dense_gradient[convnet.PADDING] = 0

    def compute_loss(name, perturbation):
        return -np.log(
            abs(
                1
                - labels
                - network.predict(
                    weights | {name: weights[name] + perturbation}, encoded_texts
                )
            )
        ).mean()

    for name, gradient in (gradients | {"table": dense_gradient}).items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2e-3 == pytest.approx(np.linalg.norm(gradient), rel=0.02), name


def test_scores_are_independent_of_batching_and_chunk_size(untrained, monkeypatch):
    network, weights, encoded_texts = untrained
    unbatched_scores = [
        network.predict(
            weights, encoded_texts._make([token_ids, np.array([0, len(token_ids)])])
        )[0]
        for token_ids in encoded_texts.each()
    ]
    monkeypatch.setattr(convnet, "STRETCH", 4)
    np.testing.assert_allclose(
        network.predict(weights, encoded_texts), unbatched_scores, rtol=1e-6
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"aa": (0.1, 0.305), "bb": (0.805, 0.99), "cc": (0.2, 0.9)}
    cases = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    scored_rows = [
        (doc_id, *case) for doc_id, case in enumerate([*cases, ("rare", 1, 0.2)])
    ]
    scored_df = table(
        spark,
        scored_rows,
        "doc_id long, lang string, toxic int, score double",
        clashing=False,
    )
    thresholds_df = calibrate_thresholds(
        scored_df.drop("toxic"), scored_df.select("doc_id", "toxic")
    )
    assert rows(thresholds_df) == [("aa", 0.3), ("bb", 0.81), ("cc", 0.7)]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        ConvNet,
        "fit",
        lambda self, examples, labels: sample_sizes.append(len(examples)),
    )
    docs_df = make_documents_df(spark, [f"{doc_id:010}" for doc_id in range(200)])
    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], "doc_id long, toxic int"
    )
    fit_toxicity_model(docs_df, labels_df, sample_per_class=30)
    fit_toxicity_model(docs_df, labels_df, sample_bytes=250)
    assert sample_sizes == [60, 25]


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    labels_df = table(spark, [], "doc_id long, toxic int")
    assert rows(
        classify_toxicity(make_documents_df(spark, ["snarx"]), labels_df, SMALL_MODEL)
    ) == [(0, "und", 0.5, 0.7, False)]
    assert (
        rows(classify_toxicity(make_documents_df(spark, []), labels_df, SMALL_MODEL))
        == []
    )
