"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every word enters the network as an embedding of the word itself and the mean
embedding of its character five-grams, so spelling variants share evidence.  The
network reads windows of ``WINDOW`` words that overlap by half; a document
scores as its most toxic window.  The network is small and written in numpy:
one task fits it on a bounded sample of labelled documents, and only its
weights return, to travel with the tasks that score all texts.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import documents, text_or_empty
from streamlab.sources.tables import read_table

WINDOW, STRIDE = 32, 16
LOG_BUCKETS, WIDTH, HIDDEN = 17, 4, 8
BUCKETS = 1 << LOG_BUCKETS
# Labelled documents to learn from, of either class, and the longest text that is learned from, in characters.
SAMPLE_PER_CLASS, SAMPLE_CHARS = 2000, 20_000
STEPS, BATCH, RATE = 450, 128, 0.01
# Steps between choosing each text's highest window anew.
ROUND = 90
# Texts whose five-grams are counted at once.
TEXTS_AT_ONCE = 200
# Words a task scores at once.
SLICE_WORDS = 150_000
PAD = -1


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def hashed_inputs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For distinct words: a bucket for each word, and the buckets of all five-grams with each word's first position."""
    # Two line breaks between words: what lies two places from a letter is in its word or a break.
    chars = np.frombuffer("\n\n".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    middle = np.flatnonzero(chars != 10)
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - LOG_BUCKETS)
    grams = np.zeros(len(middle), np.uint64)
    for step in range(-2, 3):
        grams = (grams + chars[middle + step]) * np.uint64(0x10000F5)
    place = (np.arange(len(middle)) - np.repeat(starts, lengths)).astype(np.uint64)
    spread = (chars[middle] + np.uint64(1)) * (place * np.uint64(2) + np.uint64(1)) * mix
    spread ^= spread >> np.uint64(31)
    whole = (np.add.reduceat(spread, starts) * mix) >> shift
    return whole.astype(np.int64), ((grams * mix) >> shift).astype(np.int64), starts


def windows_of(lengths: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (``PAD`` behind a text's end) of all windows over texts laid end to end, and each window's text."""
    offset, starts, ends, owner = 0, [], [], []
    for k, n in enumerate(lengths):
        own = np.arange(0, max(n - WINDOW + STRIDE, 1), STRIDE) + offset
        offset += n
        starts.append(own)
        ends.append(np.full(len(own), offset))
        owner.append(np.full(len(own), k))
    at = np.concatenate(starts)[:, None] + np.arange(WINDOW)
    return np.where(at < np.concatenate(ends)[:, None], at, PAD), np.concatenate(owner)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def association(parts: Iterable[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often a word bucket occurs in toxic texts than chance has it, in standard errors (scaled).

    ``parts`` hold distinct ``text * BUCKETS + bucket``, each for some of the texts.  Rare words stay near 0.
    """
    toxic, seen, share = np.zeros(BUCKETS), np.zeros(BUCKETS), labels.mean()
    for pairs in parts:
        toxic += np.bincount(pairs % BUCKETS, labels[pairs // BUCKETS], BUCKETS)
        seen += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    return np.clip((toxic - share * seen) / np.sqrt(seen * share * (1 - share) + 1) / 4, -0.5, 2)


def spread_out(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of consecutive runs, each given by its start and length; and the lengths."""
    begins = np.cumsum(counts) - counts
    return np.repeat(starts - begins, counts) + np.arange(counts.sum()), counts


class ToxicityNetwork:
    """The network's weights, by name, and how to apply and fit them."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.w = {"words": normal(BUCKETS, WIDTH, scale=0.05), "grams": normal(BUCKETS, WIDTH, scale=0.05)}
        for side in ("ahead", "back"):
            self.w |= {
                f"{side}_in": normal(2 * WIDTH, 3 * HIDDEN, scale=0.3),
                f"{side}_bias": np.zeros(3 * HIDDEN, np.float32),
                f"{side}_again": normal(HIDDEN, 3 * HIDDEN, scale=0.2),
            }
        self.w |= {"attend": normal(2 * HIDDEN, scale=0.1), "out": normal(2 * HIDDEN, scale=0.3), "out_bias": np.full(1, -0.5, np.float32)}

    def embed(self, whole: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.r_[starts, len(grams)])[:, None]
        return np.hstack([self.w["words"][whole], np.add.reduceat(self.w["grams"][grams], starts) / counts]).astype(np.float32)

    def _read(self, side: str, table: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Hidden states (position, window, unit) of one direction; ``keep`` gets what the gradient needs."""
        again, h = self.w[f"{side}_again"], HIDDEN
        gates = table @ self.w[f"{side}_in"] + self.w[f"{side}_bias"]
        state = np.zeros((len(at), h), np.float32)
        states = np.zeros((WINDOW, len(at), h), np.float32)
        for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
            x, past = gates[at[:, t]], state @ again
            rz = _sigmoid(x[:, : 2 * h] + past[:, : 2 * h])
            r, z = rz[:, :h], rz[:, h:]
            new = np.tanh(x[:, 2 * h :] + r * past[:, 2 * h :])
            there = (at[:, t] != PAD)[:, None]
            before, state = state, np.where(there, new + z * (state - new), state)
            states[t] = state
            if keep is not None:
                keep[side, t] = (before, r, z, new, past[:, 2 * h :], there)
        return states

    def logits(self, table: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit for each window; ``table`` has the embedded words, ``at`` their rows by position."""
        states = np.concatenate([self._read("ahead", table, at, keep), self._read("back", table, at, keep)], axis=2)
        weight = np.exp(np.clip(states @ self.w["attend"], -30, 30)) * (at.T != PAD)
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["out_bias"][0]

    def gradient(self, inputs: tuple, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over windows, by backpropagation through time."""
        whole, grams, starts = inputs
        table, keep, h = self.embed(*inputs), {}, HIDDEN
        error = (_sigmoid(self.logits(table, at, keep)) - labels).astype(np.float32) / len(at)
        states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
        g = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.w["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.w["attend"]
        d_table = np.zeros_like(table)
        for side, part in (("ahead", slice(0, h)), ("back", slice(h, 2 * h))):
            again, d_gates = self.w[f"{side}_again"], np.zeros((len(table), 3 * h), np.float32)
            g[f"{side}_again"], d_next = np.zeros_like(again), np.zeros((len(at), h), np.float32)
            for t in range(WINDOW - 1, -1, -1) if side == "ahead" else range(WINDOW):
                before, r, z, new, past, there = keep[side, t]
                d = d_states[t, :, part] + d_next
                d_new = there * d * (1 - z) * (1 - new**2)
                d_r, d_z = d_new * past * r * (1 - r), there * d * (before - new) * z * (1 - z)
                d_past = np.hstack([d_r, d_z, d_new * r])
                g[f"{side}_again"] += before.T @ d_past
                d_next = np.where(there, d * z, d) + d_past @ again.T
                np.add.at(d_gates, at[:, t], np.hstack([d_r, d_z, d_new]))
            g[f"{side}_in"], g[f"{side}_bias"] = table.T @ d_gates, d_gates.sum(axis=0)
            d_table += d_gates @ self.w[f"{side}_in"].T
        counts = np.diff(np.r_[starts, len(grams)])
        g["words"], g["grams"] = np.zeros_like(self.w["words"]), np.zeros_like(self.w["grams"])
        np.add.at(g["words"], whole, d_table[:, :WIDTH])
        np.add.at(g["grams"], grams, np.repeat(d_table[:, WIDTH:] / counts[:, None], counts, axis=0))
        return g

    def fit(self, texts: list[str], labels: list[int], seed: int = 11) -> ToxicityNetwork:
        """Learn from labelled texts.

        A label holds for the text, not for each window.  The first steps
        teach random windows; later ones teach the window of each text that
        scores highest, and random ones of clean texts.  With no text of
        either class every text scores close to 0.  Word embeddings start from
        how a word's texts are labelled.
        """
        if len(set(labels)) < 2:
            self.w["out"][:], self.w["out_bias"][:] = 0, -10
            return self
        rng, target = np.random.default_rng(seed), np.array(labels, np.float32)
        # Texts become numbers one by one, so only distinct words are held as strings.
        distinct: dict[str, int] = {}
        numbered = [np.array([distinct.setdefault(w, len(distinct)) for w in words_of(t)], np.int64) for t in texts]
        sizes, index = [len(ws) for ws in numbered], np.concatenate(numbered)
        whole, grams, starts = hashed_inputs(list(distinct))
        counts = np.diff(np.r_[starts, len(grams)])
        text_of = np.repeat(np.arange(len(texts)), sizes)
        seen_in = np.unique(text_of * len(distinct) + index)
        text_of, word = seen_in // len(distinct), seen_in % len(distinct)

        def gram_pairs() -> Iterator[np.ndarray]:
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                some = slice(*np.searchsorted(text_of, [first, first + TEXTS_AT_ONCE]))
                own, spans = spread_out(starts[word[some]], counts[word[some]])
                yield np.unique(np.repeat(text_of[some], spans) * BUCKETS + grams[own])

        self.w["words"][:, 0] = association([np.unique(text_of * BUCKETS + whole[word])], target)
        self.w["grams"][:, 0] = association(gram_pairs(), target)
        at, owner = windows_of(sizes)
        at = np.where(at == PAD, PAD, index[at])
        first = np.searchsorted(owner, np.arange(len(texts)))
        spans = np.diff(np.r_[first, len(owner)])
        mean, square, step = {k: np.zeros_like(v) for k, v in self.w.items()}, {k: np.zeros_like(v) for k, v in self.w.items()}, 0
        while step < STEPS:
            chosen = first + rng.integers(0, spans)
            if step >= 2 * ROUND:
                scores = self.window_logits(self.embed(whole, grams, starts), at)
                top = np.lexsort((scores, owner))[first + spans - 1]
                chosen = np.r_[top, chosen[target == 0]]
            toxic = target[owner[chosen]] == 1
            for _ in range(ROUND):
                batch = np.r_[rng.choice(chosen[toxic], BATCH // 2), rng.choice(chosen[~toxic], BATCH // 2)]
                seen, rows = np.unique(at[batch], return_inverse=True)
                gap = int(seen[0] == PAD)
                seen, rows = seen[gap:], rows.reshape(BATCH, WINDOW) - gap
                step += 1
                if not len(seen):
                    continue
                own, lengths = spread_out(starts[seen], counts[seen])
                inputs = whole[seen], grams[own], np.cumsum(lengths) - lengths
                for k, d in self.gradient(inputs, rows, target[owner[batch]]).items():
                    mean[k] += 0.1 * (d - mean[k])
                    square[k] += 0.01 * (d * d - square[k])
                    # Embeddings move slowly: a word seen in few texts must not learn their labels by heart.
                    rate = RATE * (0.1 if k in ("words", "grams") else 1)
                    self.w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def window_logits(self, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.concatenate([self.logits(table, at[i : i + 8192]) for i in range(0, len(at), 8192)])

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """A score between 0 and 1 for each text, given as its words: that of its highest window."""
        flat = pa.array([w for ws in texts for w in ws], pa.string()).dictionary_encode()
        at, owner = windows_of(map(len, texts))
        if len(flat):
            table = self.embed(*hashed_inputs(flat.dictionary.to_pylist()))
            at = np.where(at == PAD, PAD, flat.indices.to_numpy()[at])
        else:
            table = np.zeros((1, 2 * WIDTH), np.float32)
        best = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(best, owner, self.window_logits(table, at))
        return _sigmoid(best.astype(float))


def held_out(id_col: Column) -> Column:
    """Whether a document's label is kept for measuring: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, most_chars: int = SAMPLE_CHARS) -> ToxicityNetwork:
    """Fit a network on at most ``per_class`` toxic and as many clean documents, drawn by a hash of their ids.

    Labels that are null or held out are never used, nor are texts of more than
    ``most_chars`` characters (they are scored like all others).  A document
    labelled more than once is toxic if any label says so; rows that repeat an
    id each count.  These bounds keep the sample small enough for one task.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(per_class) for y in (0, 1)]
    picked = F.broadcast(drawn[0].unionByName(drawn[1]))
    texts = docs.select("doc_id", text_or_empty().alias("text")).where(F.length("text") <= most_chars)
    sample = texts.join(picked, "doc_id").repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        stored = io.BytesIO()
        np.savez(stored, **ToxicityNetwork().fit([text for text, _ in rows], [toxic for _, toxic in rows]).w)
        yield pa.RecordBatch.from_arrays([pa.array([stored.getvalue()], pa.binary())], ["weights"])

    fitted, network = sample.mapInArrow(fit, "weights binary").first(), ToxicityNetwork()
    if fitted is None:
        return network.fit([], [])
    with np.load(io.BytesIO(fitted["weights"])) as weights:
        network.w = dict(weights)
    return network


def score_texts(docs: DataFrame, network: ToxicityNetwork, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of every document and its ``score``; a null text counts as empty, and equal texts score alike."""
    picked = docs.select(*columns, text_or_empty(text_col).alias("_scored_text"))
    fields = [f for f in picked.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, waiting, size = [], [], 0
            for text in batch.column(batch.num_columns - 1):
                waiting.append(words_of(text.as_py()))
                size += len(waiting[-1])
                if size >= SLICE_WORDS:
                    scores.append(network.score(waiting))
                    waiting, size = [], 0
            if waiting:
                scores.append(network.score(waiting))
            found = pa.array(np.concatenate(scores) if scores else np.empty(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "score"])

    schema = picked.select(*[f.name for f in fields], F.lit(0.0).alias("score")).schema
    return picked.mapInArrow(run, schema)


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels of the documents that are not held out."""
    docs = documents(spark, data_dir)
    network = learn(docs, read_table(spark, data_dir, "labels"))
    scored = score_texts(docs, network, ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
