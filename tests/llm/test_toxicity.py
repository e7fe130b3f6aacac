"""The toxicity network: gradient, held-out labels, windows of long texts, missing values. All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np


from streamlab.llm.toxicity import PAD, WINDOW, ToxicityNetwork, hashed_inputs, learn, score_texts, windows_of

LABELS = "doc_id long, quality int, toxic int"


def test_gradient_equals_finite_differences():
    network, rng = ToxicityNetwork(seed=1), np.random.default_rng(2)
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    words = [f"word{k}" for k in range(12)]
    inputs = hashed_inputs(words)
    at = rng.integers(0, len(words), (3, WINDOW))
    at[1, 5:] = PAD
    labels = np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = 1 / (1 + np.exp(-network.logits(network.embed(*inputs).astype(np.float64), at)))
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    gradient = network.gradient(inputs, at, labels)
    for name, values in network.w.items():
        # Of the large tables only buckets in use have a gradient.
        flat, own = values.reshape(-1), np.asarray(gradient[name]).reshape(-1)
        for k in np.argsort(-np.abs(own))[:4]:
            kept, step = flat[k], 1e-2
            flat[k] = kept + step
            up = loss()
            flat[k] = kept - step
            down = loss()
            flat[k] = kept
            assert abs((up - down) / (2 * step) - own[k]) < 1e-4 + 0.02 * abs(own[k]), (name, k)


def test_windows_cover_every_word():
    lengths = [0, 5, WINDOW, 100]
    at, owner = windows_of(lengths)
    for text, n in enumerate(lengths):
        first = sum(lengths[:text])
        assert set(at[owner == text].ravel()) - {PAD} == set(range(first, first + n))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_learns_from_labels_that_are_not_held_out(spark):
    rng = random.Random(3)
    plain = [f"plain{k}" for k in range(200)]
    docs, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=40) + (["vile", "insult"] * 3 if toxic else [])
        rng.shuffle(words)
        docs.append((i, " ".join(words), "x"))
        # A held-out label is wrong on purpose: learning from it would show.
        labels.append((i, 1, int(toxic != is_held_out(i))))
    labels += [(None, 1, 1), (7, None, None)]
    docs += [(1000, None, None), (1001, "", "x"), (None, " ".join(rng.choices(plain, k=2000) + ["vile", "insult"] * 3), "x"), (0, docs[0][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    network = learn(table, spark.createDataFrame(labels, LABELS))
    scores = [(r["doc_id"], r["score"]) for r in score_texts(table.select("doc_id", "text"), network, ["doc_id"]).collect()]
    assert len(scores) == len(docs) and all(0 <= s <= 1 for _, s in scores)
    by_id = dict(scores)
    right = [(by_id[i] >= 0.5) == (i % 4 == 0) for i in range(400) if is_held_out(i)]
    assert np.mean(right) > 0.9
    assert by_id[None] >= 0.5, "one toxic window in a long text counts"
    assert by_id[1000] == by_id[1001] < 0.5
    assert len({s for i, s in scores if i == 0}) == 1


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    network = learn(docs, spark.createDataFrame([], LABELS))
    assert score_texts(docs, network, ["doc_id"]).first()["score"] < 0.01
    assert score_texts(docs.limit(0), network, ["doc_id"]).count() == 0
