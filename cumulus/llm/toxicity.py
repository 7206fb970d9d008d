"""Toxicity scores for documents, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, and it is toxic
when at least one sentence is.  A logistic model scores every sentence from
its words, noisy-or combines the sentence scores,

    P(document) = 1 - prod(1 - P(sentence)),

and the word weights are fitted so that the combined scores explain the
document labels.  A new document is scored the same way, except that sentences
of a small probability (under ``_STANDS_OUT``) count together as one without
any weighted word: harmless sentences do not add up, however long a text is.  No sentence is ever labelled, yet the fitted model can point
at the sentences that made a document toxic.

The model is fitted on the driver from a bounded sample of labelled rows
(``max_documents`` rows, ``max_chars`` characters in all); scoring runs
in Arrow batches over whole texts, wherever Spark places them.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_STANDS_OUT = 0.1  # probability from which a sentence counts for its document
_STEM = 4  # letters; a word's beginning stands for its inflected and compound forms

SCORE_TYPE = ("score double, sentences array<struct<start: int, end: int, score: double>>")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and word beginnings (absent ones weigh nothing) and the bias of a sentence."""

    weights: dict[str, float]
    bias: float


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Spans between sentence ends and line breaks that hold more than blanks."""
    return [m.span() for m in _SENTENCE.finditer(text) if not m[0].isspace()]


def sentence_features(sentence: str) -> set[str]:
    """The distinct lower-case words of a sentence and their beginnings, marked by a star."""
    words = set(_WORD.findall(sentence.lower()))
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


def training_sample(docs: DataFrame, labels: DataFrame, max_documents: int = 8000,
                    max_chars: int = 160_000_000) -> list[tuple[str, int]]:
    """A repeatable sample of (text, toxic) pairs, spread over all labelled documents.

    ``labels`` decides which documents may be learned from.  Rows without a
    text, an id or a 0/1 label teach nothing and are left out.  Only where the
    texts together exceed ``max_chars`` are the longest ones left out too.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents))
    rank = F.struct(F.length("text").alias("chars"), F.xxhash64("doc_id").alias("draw"))
    known = (docs.where(F.length("text") > 0).select("doc_id", "text", rank.alias("rank"))
             .join(F.broadcast(chosen), "doc_id"))
    ranks = sorted(tuple(r.rank) for r in known.select("rank").collect())
    held = bisect_right(list(accumulate(chars for chars, _ in ranks)), max_chars)
    if not held:
        return []
    chars, draw = ranks[held - 1]
    last = F.struct(F.lit(chars).cast("int").alias("chars"), F.lit(draw).cast("long").alias("draw"))
    rows = known.where(F.col("rank") <= last).select("text", "toxic").collect()
    return sorted((r.text, r.toxic) for r in rows)


def fit(sample: list[tuple[str, int]], min_documents: int = 4, rounds: int = 60,
        shrink: float = 1e-3) -> ToxicityModel:
    """Fit sentence weights to document labels: select features, then refit the selected ones.

    A feature must occur in ``min_documents`` sampled documents.  The first fit
    pulls weights that explain little to exactly zero (by ``shrink``); the
    second is free of that pull, which would keep real weights too small.  A
    sample with one class only gives a model that always answers its rate.
    """
    labels = np.array([y for _, y in sample], dtype=float)
    if len(set(labels)) < 2:
        rate = (labels.sum() + 0.5) / (len(labels) + 1.0)
        return ToxicityModel({}, math.log(rate / (1 - rate)))
    texts = [text for text, _ in sample]
    seen: Counter[str] = Counter()
    for text in texts:
        seen.update(sentence_features(text))
    vocabulary = sorted(w for w, n in seen.items() if n >= min_documents)
    del seen  # most words are rare and only take memory from here on
    weights, _ = _ascend(texts, labels, vocabulary, rounds, shrink)
    vocabulary = [w for w, x in zip(vocabulary, weights) if x]
    weights, bias = _ascend(texts, labels, vocabulary, 3 * rounds, 0.0)
    return ToxicityModel(dict(zip(vocabulary, map(float, weights))), bias)


def _ascend(texts: list[str], labels: np.ndarray, vocabulary: list[str], rounds: int,
            shrink: float) -> tuple[np.ndarray, float]:
    """Proximal gradient ascent on the noisy-or likelihood of the document labels."""
    number = {w: i for i, w in enumerate(vocabulary)}
    words, owners, documents = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for start, end in sentence_spans(text):
            known = sorted(number[w] for w in sentence_features(text[start:end]) if w in number)
            words.extend(known)
            owners.extend([len(documents)] * len(known))
            documents.append(d)
    words, owners, documents = (np.array(x, dtype=np.intc) for x in (words, owners, documents))
    weights, bias = np.zeros(len(vocabulary)), -9.0
    speed, bias_speed = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(rounds):
        z = np.clip(bias + np.bincount(owners, weights[words], len(documents)), -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(documents, np.log1p(-p), len(labels)))
        # Slope of the log-likelihood by z: a clean document pushes each of its sentences
        # down, a toxic one lifts each by the share of the blame that it can carry.
        blame = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = blame[documents] * p
        gradient = np.bincount(words, slope[owners], len(vocabulary)) / len(labels)
        bias_gradient = slope.sum() / len(labels)
        speed += gradient ** 2
        bias_speed += bias_gradient ** 2
        step = 0.5 / np.sqrt(speed)
        weights += step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * shrink, 0)
        bias += 0.5 * bias_gradient / math.sqrt(bias_speed)
    return weights, float(bias)


def score_text(model: ToxicityModel, text: str | None, blame: float = 0.5) -> tuple[float, list]:
    """Noisy-or score of a whole text and the sentences that reach ``blame`` themselves."""
    text = text or ""
    clean, found = -math.log1p(math.exp(model.bias)), []
    if not model.weights.keys() & sentence_features(text):  # no sentence has anything to tell apart
        return 1 - math.exp(clean), found
    for start, end in sentence_spans(text):
        known = model.weights.keys() & sentence_features(text[start:end])
        z = max(-30.0, min(30.0, model.bias + sum(model.weights[w] for w in sorted(known))))
        p = 1 / (1 + math.exp(-z))
        if p >= _STANDS_OUT:
            clean += math.log1p(-p)
        if p >= blame:
            found.append((start, end, p))
    return 1 - math.exp(clean), found


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of the document's ``score`` and its offending ``sentences``.

    Null and empty texts have only the background probability.  Equal
    texts score equally; the whole text counts, however long it is.
    """
    @F.pandas_udf(SCORE_TYPE)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score_text(model, t) for t in texts], columns=["score", "sentences"])

    return scored(text)
