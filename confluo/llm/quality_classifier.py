"""Quality classifier on subword embeddings, in the manner of fastText.

A document is the average of learned vectors: one for each hashed word, for the word's
character n-grams, and for each pair of neighbouring words.  A softmax over two classes sits on the
average.  Training is plain stochastic gradient descent in numpy on a bounded sample of labelled
documents.

Scoring needs no vectors: the output is linear in the average, so each bucket's vector is
reduced to the one number by which it moves the score, and a word's number is worked out once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.llm.tokens import REMEMBERED, once_per_worker

BUCKETS = 1 << 18
GRAMS = (3, 4)
BLOCK = 1 << 20  # letters
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_buckets(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words and of their character n-grams (over bytes, with word ends marked), and whose each is.

    They come in blocks, which bounds the memory for words of any length.
    """
    letters = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8)
    ends = np.cumsum([len(w) + 2 for w in words])
    buckets, owners = [np.array([crc32(w) % BUCKETS for w in words], np.int64)], [np.arange(len(words))]
    for start in range(0, len(letters), BLOCK):
        block = letters[start:start + BLOCK + max(GRAMS) - 1].astype(np.uint64)
        at = np.searchsorted(ends, np.arange(start, start + len(block)), "right")
        for n in GRAMS:
            inside = np.flatnonzero(at[:-n + 1] == at[n - 1:])  # n-grams that stay in their word
            inside = inside[inside < BLOCK]
            gram = np.full(len(inside), n, np.uint64)
            for i in range(n):
                gram = (gram << np.uint64(8)) | block[inside + i]
            buckets.append(((gram * _PAIR) >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(at[inside])
        yield np.concatenate(buckets), np.concatenate(owners)
        buckets, owners = [], []


def pair_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, from the words' hashes; a word said twice is the same pair for all words."""
    mixed = (hashes[:-1] * _PAIR) ^ (hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed[hashes[:-1] == hashes[1:]] = 0
    return ((mixed >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text and how often each occurs."""
    words = text.encode("utf-8", "surrogatepass").split() if text else []
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.array([crc32(w) for w in words], np.uint64)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    times = np.array(list(counts.values()))
    pairs = pair_buckets(hashes)
    total = np.bincount(pairs, minlength=BUCKETS)
    for own, owners in word_buckets(list(counts)):
        total += np.bincount(own, times[owners], BUCKETS).astype(np.int64)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


@dataclass
class Model:
    """``pull`` of each bucket on the log odds of class 1, and their constant."""

    pull: np.ndarray
    bias: float


def train(texts: list[str | None], labels: list[int], *, size: int = 8, epochs: int = 12, rate: float = 0.5,
          seed: int = 7) -> Model:
    """Fits vectors and softmax output; the rate falls to 0 over all steps."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    known = [(f, (c / c.sum()).astype(np.float32), y) for (f, c), y in zip(map(features, texts), labels) if len(f)]
    steps, done = epochs * len(known), 0
    for _ in range(epochs):
        for k in rng.permutation(len(known)):
            buckets, weights, label = known[k]
            step = rate * (1 - done / steps)
            done += 1
            had = vectors[buckets]
            mean = weights @ had
            scores = mean @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * error
            # each bucket learns from how much of the text it makes up; the length evens that out
            vectors[buckets] = had - np.outer(weights, step * len(buckets) ** 0.5 * back)
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class Scorer:
    """Scores texts; remembers a bounded number of words."""

    def __init__(self, model: Model, remembered: int = REMEMBERED):
        self.model, self.remembered = model, remembered
        self._words: dict[bytes, tuple[float, int, int]] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Works out each word's pull, its number of buckets and its hash."""
        for i in range(0, len(words), 10_000):
            some = words[i:i + 10_000]
            pulls, sizes = np.zeros(len(some)), np.zeros(len(some), np.int64)
            for buckets, owners in word_buckets(some):
                pulls += np.bincount(owners, self.model.pull[buckets], len(some))
                sizes += np.bincount(owners, minlength=len(some))
            self._words.update(zip(some, zip(pulls.tolist(), sizes.tolist(), map(crc32, some))))

    def score(self, text: str | None) -> float:
        """Probability of class 1; a text without words gets the output's constant."""
        words = text.encode("utf-8", "surrogatepass").split() if text else []
        if not words:
            return float(1 / (1 + np.exp(-self.model.bias)))
        if len(self._words) > self.remembered:
            self._words.clear()
        self._learn([w for w in set(words) if w not in self._words])
        pulls, sizes, hashes = zip(*map(self._words.__getitem__, words))
        pairs = pair_buckets(np.array(hashes, np.uint64))
        total = sum(pulls) + float(self.model.pull[pairs].sum(dtype=np.float64))
        odds = self.model.bias + total / (sum(sizes) + len(pairs))
        return float(1 / (1 + np.exp(-odds)))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", *, most_rows: int = 6000) -> Model:
    """Trains on at most ``most_rows`` labelled documents, the first by a hash of their id.

    That bounds what the training process holds; labelled rows with a null label are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_y"))
              .orderBy(F.xxhash64("_id"), "_id", "_y").limit(most_rows))
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_t")).join(F.broadcast(chosen), "_id")
            .orderBy(F.xxhash64("_id"), "_id", "_y", "_t").limit(most_rows).collect())
    return train([r["_t"] for r in rows], [r["_y"] for r in rows])


def with_quality(docs: DataFrame, model: Model, text: str = "text", *, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for likelier good) and ``predicted`` (1 from the threshold on).

    Only the text counts.  Every row is kept; columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, fixed by BUCKETS
    name = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = once_per_worker(("quality", name), lambda: Scorer(shared.value))
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
