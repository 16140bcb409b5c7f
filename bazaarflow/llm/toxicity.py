"""Toxicity by a support vector machine on a subsequence string kernel.

Two words are similar when they share many three-letter subsequences.  Letters
may lie apart: every letter skipped halves a subsequence's weight.  So an
insult is still known with letters inserted, left out or exchanged, or with
another ending.  The kernel is evaluated against landmark words alone (the
Nyström approximation).  A text is described by the highest similarity that
any of its words has with each landmark, and a linear machine separates toxic
from clean texts on these features.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.language_id import held_out
from bazaarflow.llm.tables import Workspace, read_corpus

#: Labelled documents that the model is fitted on, drawn by the hash of their ids.
TRAINING_DOCUMENTS = 20_000
LANDMARKS = 96
#: Letters that may lie between two letters of a subsequence, and the weight that each costs.
MAX_GAP, GAP_WEIGHT = 2, 0.5
#: Similarities below this count as none.
LEAST_SIMILARITY = 0.45
#: Longer words are compared in overlapping parts.
PART = 24
#: From this score on, a text is called toxic.
TOXIC_FROM = 0.3
#: Words that a worker remembers as harmless before it forgets them all.
REMEMBERED_WORDS = 300_000

_SPELLED = re.compile(r"(?<!\S)(?:\S[ \t]+){2,}\S(?!\S)")


@lru_cache(maxsize=None)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (3 x n) and weights of all three-letter subsequences of a word."""
    step = range(1, MAX_GAP + 2)
    found = [(i, i + a, i + a + b, GAP_WEIGHT ** (a + b - 2)) for i in range(length) for a in step for b in step if i + a + b < length]
    table = np.array(found, dtype=np.float64).reshape(-1, 4)
    return table[:, :3].astype(np.int64).T, table[:, 3].astype(np.float32)


class SubsequenceKernel:
    """Similarity (0 to about 1) of any word with each landmark."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        letters = sorted(set("".join(landmarks)))
        self.size = len(letters) + 1
        self.place = {c: i + 1 for i, c in enumerate(letters)}
        self.weights = np.zeros((self.size ** 3, len(landmarks)), dtype=np.float32)
        for k, word in enumerate(landmarks):
            codes, weights = self._codes([word])
            np.add.at(self.weights[:, k], codes[0], weights)
            self.weights[:, k] /= max(1e-9, math.sqrt(float(self.weights[:, k] @ self.weights[:, k])))
        self.highest = self.weights.max(axis=1, initial=0)

    def _codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Subsequences of words of one length, as numbers; letters that no landmark has are 0."""
        at = np.array([[self.place.get(c, 0) for c in w] for w in words], dtype=np.int64)
        (i, j, k), weights = _triples(at.shape[1])
        codes = (at[:, i] * self.size + at[:, j]) * self.size + at[:, k]
        codes[(at[:, i] == 0) | (at[:, j] == 0) | (at[:, k] == 0)] = 0
        return codes, weights

    def similar(self, words: Iterable[str]) -> dict[str, np.ndarray]:
        """The words that are similar to any landmark, with their similarities."""
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        out = {}
        for length, group in by_length.items():
            if length < 3 or not self.landmarks:
                continue
            for first in range(0, len(group), 5000):
                part = group[first:first + 5000]
                codes, weights = self._codes(part)
                norm = math.sqrt(float(weights @ weights))
                # No landmark can be nearer than the sum of the highest weights.
                for i in np.flatnonzero(self.highest[codes] @ weights / norm >= LEAST_SIMILARITY):
                    near = weights @ self.weights[codes[i]] / norm
                    if near.max() >= LEAST_SIMILARITY:
                        out[part[i]] = np.where(near >= LEAST_SIMILARITY, near, 0)
        return out


def words_of(text: str | None) -> set[str]:
    """Lower-case words of a text; long ones in parts, and words spelled letter by letter put together."""
    lower = (text or "").lower()
    words = set(lower.split())
    for spelled in _SPELLED.findall(lower):
        words.add("".join(spelled.split()))
    for w in [w for w in words if len(w) > PART]:
        words.remove(w)
        words.update(w[i:i + PART] for i in range(0, len(w) - PART // 2, PART // 2))
    return words


class TextFeatures:
    """Highest similarity of a text's words with each landmark, remembering words already compared."""

    def __init__(self, kernel: SubsequenceKernel):
        self.kernel = kernel
        self.harmless: set[str] = set()
        self.close: dict[str, np.ndarray] = {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.kernel.landmarks)))
        for i, text in enumerate(texts):
            words = words_of(text)
            new = words - self.harmless - self.close.keys()
            if new:
                found = self.kernel.similar(new)
                if len(self.harmless) + len(self.close) > REMEMBERED_WORDS:
                    self.harmless, self.close = set(), {}
                    found = self.kernel.similar(words)
                    new = words
                self.close.update(found)
                self.harmless |= new - found.keys()
            for w in words & self.close.keys():
                np.maximum(out[i], self.close[w], out=out[i])
        return out


def choose_landmarks(examples: DataFrame, n: int) -> list[str]:
    """The words that tell toxic texts best, from (text, toxic).

    Counts of texts per word and label run in Spark; n words come back.
    """
    split = F.arrow_udf(_word_lists, "array<string>")
    words = examples.select("toxic", F.explode(split("text")).alias("word")).where(F.length("word").between(3, PART))
    total = examples.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = total["t"] or 0, total["n"] - (total["t"] or 0)
    if not toxic or not clean:
        return []
    counts = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    share, rest = F.col("t") / toxic, (F.col("n") - F.col("t")) / clean
    # Difference of the shares in standard errors, with one text added to each side.
    spread = F.sqrt((F.col("t") + 1) / (toxic * toxic) + (F.col("n") - F.col("t") + 1) / (clean * clean))
    best = counts.where(share > rest * 3).orderBy(F.desc((share - rest) / spread), "word").limit(n)
    return [r["word"] for r in best.collect()]


def _word_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sorted(words_of(t)) for t in texts.to_pylist()], pa.list_(pa.string()))


def fit_linear_machine(x: np.ndarray, y: np.ndarray, strength: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset with the least squared hinge loss; y is 0 or 1."""
    signs, x = np.where(y > 0, 1.0, -1.0), np.column_stack((x, np.ones(len(x))))
    weight = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum()))
    ridge = np.full(x.shape[1], strength)
    ridge[-1] = 0
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method; only texts inside the margin count
        inside = signs * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.diag(ridge + 1e-9), a.T @ signs[inside])
        if np.allclose(new, w, atol=1e-7):
            break
        w = 0.5 * w + 0.5 * new
    return w[:-1], float(w[-1])


def fit_probability(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margin to probability."""
    a, b = 1.0, 0.0
    # One example of either kind is spread over the targets, so the curve stays finite.
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        hess = np.array([[(h * margin * margin).sum() + 1e-6, (h * margin).sum()], [(h * margin).sum(), h.sum() + 1e-6]])
        step = np.linalg.solve(hess, [(g * margin).sum(), g.sum()])
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return float(a), float(b)


def toxicity_model(ws: Workspace, docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
                   landmarks: int = LANDMARKS):
    """A column function text -> score, learned from documents that aren't held out.

    At most ``training_documents`` labelled ones are used.  Where the labels
    hold one kind only, every score is that kind's share.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_documents)
    examples = ws.store(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "examples")
    kernel = SubsequenceKernel(choose_landmarks(examples, landmarks))

    features = F.arrow_udf(_feature_lists(kernel), "array<double>")
    rows = examples.select(features("text").alias("x"), "toxic").collect()
    y = np.array([r["toxic"] for r in rows], dtype=np.float64)
    if not kernel.landmarks:
        share = float(y.mean()) if len(y) else 0.0
        return lambda text: F.lit(share)
    x = np.array([r["x"] for r in rows])
    # Nyström: features whose inner products approximate the kernel between texts.
    among = np.array([kernel.similar([w]).get(w, np.zeros(len(kernel.landmarks))) for w in kernel.landmarks])
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    strong = values > 1e-3
    basis = vectors[:, strong] / np.sqrt(values[strong])
    weights, offset = fit_linear_machine(x @ basis, y)
    slope, shift = fit_probability(x @ basis @ weights + offset, y)
    return F.arrow_udf(_scores(kernel, slope * (basis @ weights), slope * offset + shift), "double")


def _feature_lists(kernel: SubsequenceKernel):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = TextFeatures(kernel)
        for texts in batches:
            yield pa.array(list(features(texts.to_pylist())), pa.list_(pa.float64()))
    return run


def _scores(kernel: SubsequenceKernel, weights: np.ndarray, offset: float):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = TextFeatures(kernel)
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(features(texts.to_pylist()) @ weights + offset, -30, 30))), pa.float64())
    return run


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM, **options) -> DataFrame:
    """One row per document: (doc_id, held_out, score, predicted).

    ``score`` (0 to 1) is higher the likelier the text is toxic; an empty or
    null text scores as one without any known insult.  ``predicted`` is 1 from
    ``toxic_from`` on.
    """
    score = toxicity_model(Workspace(spark, "toxicity"), docs, labels, **options)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    return score_toxicity(spark, read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
