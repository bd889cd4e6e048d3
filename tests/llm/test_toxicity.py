"""Tests for the toxicity classifier's gradients, held-out accuracy and per-language thresholds.

The insults are made-up words used only for testing.
"""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import toxicity
from marketloom.llm.convnet import NetworkConfig, ConvNet, hash_words
from marketloom.llm.toxicity import SampleLimits, calibrate, train_filter
from tests.llm.corpora import make_document, documents, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblewort", "snark", "Blörk", "zounderkite"]


def generate_labelled_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    rng, texts = random.Random(seed), []
    labels = (np.arange(count) % 5 == 0).astype(int)
    for label in labels:
        insults = rng.sample(INSULTS, 2) if label else []
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randint(0, 80)),
                    *insults,
                    generate_text(rng, 20),
                ]
            )
        )
    return texts, labels


@pytest.fixture(scope="module")
def trained(spark, odd_rows):
    texts, true_labels = generate_labelled_texts(500, seed=10)
    rows = [make_document(10_000 + n, text) for n, text in enumerate(texts)]
    labels = [
        (10_000 + n, int(label) ^ (n % 97 == 1)) for n, label in enumerate(true_labels)
    ]
    labels += [
        labels[0],
        (10_000, 0),
        (None, 1),
        (3, None),
        (77_777, 1),
        (-4, 0),
        (15, 0),
    ]
    return train_filter(
        documents(spark, rows + odd_rows, True), table(spark, labels, LABELS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    texts, labels = generate_labelled_texts(20, seed=11)
    network = ConvNet(NetworkConfig(least_steps=10)).fit(pa.array(texts), labels)
    jitter = np.random.default_rng(0).normal(0, 0.1, network.embeddings.shape)
    network.kernels, network.embeddings = (
        network.kernels.astype(float),
        network.embeddings + jitter,
    )
    word_hashes, offsets = hash_words(pa.array(texts), network.shape)
    network.embeddings[0] = 0
    dense_grads, row_indices, row_grads = network.gradients(
        np.split(network.rows_of(word_hashes), offsets[1:], axis=1), labels
    )

    def compute_loss() -> float:
        noise = network.shape.label_noise
        probs = noise + (1 - 2 * noise) * network.score(pa.array(texts))
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[row_indices] = row_grads
    parameters = network.kernels, network.biases, network.weights, network.intercept
    for param, grad in zip(
        [*parameters, network.embeddings], [*dense_grads, embedding_grads]
    ):
        max_index = np.abs(grad).argmax()
        base_loss = compute_loss()
        param.flat[max_index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            grad.flat[max_index], rel=1e-3
        )
        param.flat[max_index] -= 1e-6


def test_wide_kernels_learn_toxic_phrase_of_benign_words():
    rng = random.Random(12)
    labels = np.arange(700) % 2
    texts = [
        f"{generate_text(rng, 4)} get {'' if label else generate_text(rng, 4)} lost {generate_text(rng, 4 + 4 * label)}"
        for label in labels
    ]
    network = ConvNet(NetworkConfig(least_steps=1500)).fit(
        pa.array(texts[:500]), labels[:500]
    )
    assert ((network.score(pa.array(texts[500:])) >= 0.5) == labels[500:]).mean() > 0.95


def test_unseen_documents_are_scored_on_full_text_regardless_of_metadata(
    spark, trained
):
    texts, labels = generate_labelled_texts(200, seed=13)
    texts.append(generate_text(random.Random(14), 300_000) + " «SNARK», grumblewort!")
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    rows.append(make_document(None, texts[0], lang=None, source=None))
    predictions = (
        trained.judge(documents(spark, rows)).select("score", "rejected").collect()
    )
    assert [row.rejected for row in predictions] == [*map(bool, labels), True, True]
    assert predictions[-1].score == predictions[0].score


def test_filter_keeps_non_toxic_edge_case_rows(trained, odd_docs, no_docs):
    assert Counter(trained.keep_clean(odd_docs).collect()) == Counter(
        odd_docs.collect()
    )
    assert trained.keep_clean(no_docs).collect() == []


def test_calibration_adjusts_thresholds_only_with_sufficient_evidence(spark):
    scored = [("shy", 1, 0.455)] * 9 + [("shy", 0, 0.1)] * 30 + [("shy", 1, 0.9)] * 5
    scored += [(None, 0, 0.805)] * 9 + [(None, 1, 1.0)] * 9
    scored += [("fine", 1, 0.95), ("fine", 0, 0.05)] * 20 + [("rare", 1, 0.3)] * 3
    thresholds = calibrate(table(spark, scored, "lang string, toxic int, score double"))
    assert dict(thresholds.collect()) == {"+shy": 0.45, "~": 0.81}


def test_training_respects_sample_limits(spark, odd_docs, odd_rows, monkeypatch):
    samples = []
    monkeypatch.setattr(toxicity, "_draw", _record_results(toxicity._draw, samples))
    labels = table(
        spark, [(row[0], n % 2) for n, row in enumerate(odd_rows)], LABELS_SCHEMA
    )
    train_filter(
        odd_docs, labels, SampleLimits(rows=10, size=2000), NetworkConfig(least_steps=1)
    )
    for label in (0, 1):
        texts = [row["text"] for row in samples[0].to_pylist() if row["toxic"] == label]
        assert 0 < len(texts) <= 10 and len("".join(texts).encode()) <= 2000


def test_calibration_uses_all_labels_not_used_for_training(spark, monkeypatch):
    samples, calibration_inputs = [], []
    monkeypatch.setattr(toxicity, "_draw", _record_results(toxicity._draw, samples))
    monkeypatch.setattr(
        toxicity, "calibrate", lambda df: calibration_inputs.append(df) or calibrate(df)
    )
    texts, true_labels = generate_labelled_texts(100, seed=15)
    # Each text appears under two IDs. The lang column holds the ID so rows can be identified later.
    docs = documents(
        spark, [make_document(n, texts[n % 100], lang=str(n)) for n in range(200)]
    )
    labels = table(
        spark, [(n, int(true_labels[n % 100])) for n in range(200)], LABELS_SCHEMA
    )
    train_filter(docs, labels, SampleLimits(rows=10), NetworkConfig(least_steps=1))
    train_texts = samples[0]["text"].to_pylist()
    holdout_ids = {
        row.doc_id for row in labels.filter(F.xxhash64("doc_id") % 8 == 0).collect()
    }
    unused_ids = {n for n in range(200) if texts[n % 100] not in train_texts}
    assert len(unused_ids) == 160
    assert sorted(int(row.lang) for row in calibration_inputs[0].collect()) == sorted(
        holdout_ids | unused_ids
    )


def test_filter_rejects_nothing_when_a_class_is_missing(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        predictions_df = train_filter(
            docs, table(spark, [(0, 0), (3, 0)], LABELS_SCHEMA)
        ).judge(odd_docs)
        assert predictions_df.select("score", "rejected").distinct().collect() == [
            (0.5, False)
        ]


def _record_results(func, results: list):
    def wrapper(*args):
        results.append(func(*args))
        return results[-1]

    return wrapper


def test_training_does_not_materialize_all_word_hashes():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    texts = pa.array([" ".join(rng.choices(words, k=1000)) for _ in range(3000)])
    network = ConvNet(NetworkConfig(epochs=0, least_steps=1))
    hash_bytes = hash_words(texts[:1], network.shape)[0].nbytes * len(texts)
    tracemalloc.start()
    try:
        network.fit(texts, np.arange(len(texts)) % 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(network.hashes) > len(words) and peak_bytes < hash_bytes
