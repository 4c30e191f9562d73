"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

A linear classifier over the words of a text is fitted with the non-negative
positive-unlabelled risk: the loss of unlabelled texts as negatives, less the
share of it that hidden positives cause (known from the class prior), never
taken below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.llm.common import text_chunks, word_hashes

# Bytes that part words: everything in ASCII but letters and digits.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Words share their meaning with their stems: word beginnings of so many bytes count too.
_STEMS = (4, 5, 6, 7, 8)
_SLOTS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Word hashes in ascending order, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of being toxic for each whole text; null counts as empty."""
        total = np.full(len(texts), self.bias)
        slots = np.zeros(_SLOTS, bool)
        slots[(self.words % np.uint64(_SLOTS)).astype(np.int64)] = True
        for first, run in text_chunks(texts):
            hashes, owner = word_hashes(run, _BREAKS, _STEMS)
            maybe = np.flatnonzero(slots[(hashes % np.uint64(_SLOTS)).astype(np.int64)])
            place = np.searchsorted(self.words, hashes[maybe])
            place[place == len(self.words)] = 0
            hit = self.words[place] == hashes[maybe] if len(self.words) else np.zeros(0, bool)
            pairs = np.unique(np.stack([owner[maybe][hit], place[hit]]), axis=1)
            np.add.at(total, first + pairs[0], self.weights[pairs[1]])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, features: int = 4096, passes: int = 400, decay: float = 1e-5
) -> ToxicityModel:
    """Fit a classifier to texts given as arrays of distinct word hashes.

    Only words that at least two positive texts hold and that are more frequent
    among them than among unlabelled texts, or the reverse, become features.
    """
    sides = [np.concatenate([*x, np.zeros(0, np.uint64)]).astype(np.uint64) for x in (positive, unlabelled)]
    words, code = np.unique(np.concatenate(sides), return_inverse=True)
    n_pos, n_unl = max(1, len(positive)), max(1, len(unlabelled))
    in_pos = np.bincount(code[: len(sides[0])], minlength=len(words))
    in_unl = np.bincount(code[len(sides[0]) :], minlength=len(words))
    a, b = in_pos / n_pos, in_unl / n_unl
    spread = np.sqrt((a + b + 1 / n_unl) * (1 / n_pos + 1 / n_unl))
    signal = np.where(in_pos + in_unl >= 4, np.abs(a - b) / spread, 0)
    chosen = np.sort(np.argsort(-signal, kind="stable")[:features])
    chosen = chosen[signal[chosen] > 3]
    column = np.full(len(words), -1)
    column[chosen] = np.arange(len(chosen))

    def matrix(texts: list[np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        used = column[codes] >= 0
        return row[used], column[codes][used]

    data = [(len(positive), *matrix(positive, code[: len(sides[0])])), (len(unlabelled), *matrix(unlabelled, code[len(sides[0]) :]))]
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    moment, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    for step in range(1, passes + 1):
        chance = [1 / (1 + np.exp(-np.clip(bias + np.bincount(r, weights[c], n), -30, 30))) for n, r, c in data]
        # Squared error of the probability: bounded, so that a few sure
        # positives cannot drive the corrected risk below zero.
        as_negative = [float(np.mean(p**2)) if len(p) else 0.0 for p in chance]
        steep = [2 * p * (1 - p) for p in chance]
        if as_negative[1] - prior * as_negative[0] >= 0:
            slopes = -prior * steep[0], chance[1] * steep[1]
        else:
            slopes = prior * chance[0] * steep[0], -chance[1] * steep[1]
        slope = np.zeros(len(chosen) + 1)
        for (n, r, c), s in zip(data, slopes, strict=True):
            if n:
                slope[:-1] += np.bincount(c, s[r], len(chosen)) / n
                slope[-1] += s.mean()
        slope[:-1] += decay * weights
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        change = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(words[chosen], weights, float(bias))


def distinct_words(texts: list[bytes]) -> list[np.ndarray]:
    """The hashes of each text's distinct words and stems."""
    hashes, owner = word_hashes(texts, _BREAKS, _STEMS)
    order = np.lexsort([hashes, owner])
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (np.diff(hashes) != 0) | (np.diff(owner) != 0)][: len(hashes)]
    return np.split(hashes[new], np.searchsorted(owner[new], np.arange(1, len(texts))))


def _distinct_words(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[bytes] = []
            for _, run in text_chunks(batch["text"]):
                found += [x.tobytes() for x in distinct_words(run)]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": found})

    return docs.select("toxic", "text").mapInPandas(scan, "toxic boolean, words binary")


def train(docs: DataFrame, labels: DataFrame, usable: Column, max_examples: int = 1500, prior: float | None = None) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), using only rows where ``usable`` holds.

    ``usable`` is a condition on doc_id. Confirmed examples are rows labelled
    toxic; unlabelled text is any usable row. At most ``max_examples`` of each
    are used, chosen by a hash of their id. ``prior`` is the share of toxic
    texts; by default the share among usable labels, held within 0.001 and 0.5.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    if prior is None:
        prior = min(0.5, max(0.001, known.agg(F.avg("toxic")).first()[0] or 0.1))
    toxic = known.where("toxic = 1").select("doc_id")
    shuffled = F.xxhash64(F.lit("sample"), "doc_id")
    first = lambda ids: ids.orderBy(shuffled, "doc_id").limit(max_examples)
    ids = docs.where(usable).select("doc_id")
    positive = first(ids.join(toxic, "doc_id", "left_semi")).withColumn("toxic", F.lit(True))
    # Unlabelled text is drawn from all rows, as the class prior speaks of them all.
    other = first(ids).withColumn("toxic", F.lit(False))
    # At most twice max_examples ids are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(positive.unionByName(other)), "doc_id")
    rows = _distinct_words(sample).toPandas()
    words = [np.frombuffer(w, np.uint64) for w in rows["words"]]
    sides = {side: [w for w, t in zip(words, rows["toxic"], strict=True) if t == side] for side in (True, False)}
    return fit(sides[True], sides[False], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every row of ``docs`` (doc_id, text)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = model.score(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score, "predicted": (score >= threshold).astype("int32")})

    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(scan, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.where(F.pandas_udf(score, "double")("text") < threshold)
