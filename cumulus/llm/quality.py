"""Quality scores for documents, learned without hand-made labels.

Several rules of thumb vote on each document: good, poor or no opinion.  They
overlap and err, so expectation-maximisation estimates from their agreements
alone how accurate each rule is and how likely each combination of votes marks
a good document.  Those probabilities then train a hashed linear scorer, which
also judges the documents on which the rules have no opinion.

All documents are counted for the first step, as one row per combination of
votes; the scorer is fitted on a bounded sample of ``documents`` rows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, POOR, NONE = 1, 0, 2
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_SIZE = 1 << 14


def votes(text: str | None) -> tuple[int, ...]:
    """One vote per rule.  Five rules each look for one defect and otherwise have no
    opinion: symbols, capitals, repetition, odd sentence marks, odd word lengths.
    The sixth calls a text good that is far from all of these defects."""
    text = text or ""
    words = text.split()
    if len(words) < 5:
        return (NONE,) * 6
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    symbols = 1 - (letters + len(words)) / len(text)
    capitals = sum(w.isupper() for w in words) / len(words)
    distinct = len(set(words)) / len(words) ** 0.9
    ends = len(re.findall(r"[.!?](?=\s|$)", text)) / len(words)
    mean = letters / len(words)
    defects = (symbols > 0.08, capitals > 0.3, distinct < 0.5, not 0.005 <= ends <= 0.5, not 2 <= mean <= 14)
    prose = symbols < 0.05 and capitals < 0.1 and distinct > 0.6 and 0.02 <= ends <= 0.3 and 3 <= mean <= 10
    return (*(POOR if found else NONE for found in defects), GOOD if prose else NONE)


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a document with these votes is good, by expectation-maximisation.

    Each rule has one accuracy, estimated from how often it votes with what all
    votes together make likely; no opinion counts for neither side.  Neither side is
    favoured beforehand: with a free share, calling everything good explains all votes.
    """
    keys = sorted(patterns)
    cast = np.array(keys)
    n = np.array([patterns[k] for k in keys], dtype=float)[:, None]
    sign = np.where(cast == NONE, 0, np.where(cast == GOOD, 1, -1))
    accuracy = np.full(cast.shape[1], 0.9)
    for _ in range(rounds):
        odds = sign @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-odds))[:, None]
        right = (n * np.where(sign > 0, good, 1 - good) * (sign != 0)).sum(axis=0)
        # Priors hold rules to be mostly right and keep all chances off 0 and 1.
        accuracy = (right + 9) / ((n * (sign != 0)).sum(axis=0) + 10)
    return dict(zip(keys, good[:, 0].tolist()))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, marks and word shapes of a text with their weights (length one together)."""
    counts: Counter[int] = Counter()
    for token, n in Counter(_TOKEN.findall(text or "")).items():
        shape = "A" if token.isupper() else "Aa" if token.istitle() else "a" if token.islower() else token[:1]
        counts[zlib.crc32(token.lower().encode("utf-8", "surrogatepass")) % _SIZE] += n
        counts[zlib.crc32(f"shape {shape} {min(len(token), 12)}".encode("utf-8", "surrogatepass")) % _SIZE] += n
    at = np.fromiter(counts, dtype=np.int64, count=len(counts))
    weight = np.sqrt(np.fromiter(counts.values(), dtype=float, count=len(counts)))
    return at, weight / max(np.linalg.norm(weight), 1e-9)


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        at, weight = features(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ weight, -30, 30))))


def fit(docs: DataFrame, documents: int = 4000, rounds: int = 200) -> Scorer:
    """Label all documents weakly, then fit the scorer on a repeatable sample of ``documents`` of them.

    Texts of any length may be drawn.  Spark turns them into hashed features, whose
    number is bounded, so the driver never holds the texts.
    """
    @F.pandas_udf("array<int>")
    def cast_votes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(votes(t)))

    @F.pandas_udf("at array<int>, weight array<float>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t) for t in texts], columns=["at", "weight"])

    counted = docs.select(cast_votes("text").alias("votes")).groupBy("votes").count().collect()  # at most 3**6 rows
    good = estimate({tuple(r["votes"]): r["count"] for r in counted}) if counted else {}
    chosen = docs.where(F.col("text").isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(documents)
    drawn = (docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen.distinct()), "doc_id")
             .select(cast_votes("text").alias("votes"), hashed("text").alias("found")).select("votes", "found.*").toPandas())
    if drawn.empty:
        return Scorer(np.zeros(_SIZE), 0.0)
    # The same order whatever task a document came from, so that a repeated fit gives the same scorer.
    rows = sorted(zip(drawn["votes"].map(tuple), drawn["at"].map(tuple), drawn["weight"].map(tuple)))
    target = np.array([good[cast] for cast, *_ in rows])
    at = np.concatenate([np.array(row, dtype=np.int32) for _, row, _ in rows])
    weight = np.concatenate([np.array(row, dtype=float) for *_, row in rows])
    owner = np.repeat(np.arange(len(rows)), [len(row) for _, row, _ in rows])
    weights, bias, speed = np.zeros(_SIZE), 0.0, np.full(_SIZE, 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(owner, weights[at] * weight, len(rows)), -30, 30)))
        error = (target - p) / len(rows)
        slope = np.bincount(at, error[owner] * weight, _SIZE) - 1e-5 * weights
        speed += slope ** 2
        weights += 0.3 * slope / np.sqrt(speed)
        bias += 2 * error.sum()
    return Scorer(weights, float(bias))


def quality(text: Column, scorer: Scorer) -> Column:
    """Probability that a whole text is good; null and empty texts are judged like any other."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.score).astype("float64")

    return score(text)
