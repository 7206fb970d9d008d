"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words
padded with blanks) of a language, most frequent first.  A document's own list
is compared with each profile by the out-of-place distance: how many ranks each
n-gram of the document is away from its rank in the profile, or the longest
distance possible where the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.batches import by_text_size

UNKNOWN = "und"
_SLICE = 1_000_000  # characters counted at once
_BLANK = re.compile(r"\s")
_POINT = 21  # bits of a Unicode code point; three of them make the key of an n-gram


@dataclass(frozen=True)
class Profiles:
    """Per language, n-gram keys in ascending order with the rank of each."""

    ranked: dict[str, tuple[np.ndarray, np.ndarray]]
    length: int


def ngram_counts(texts: list[str], most: int = _SLICE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays of text number, n-gram key and count, ordered by text.

    Everything but letters separates words, case does not matter, and n-grams
    do not reach across words.  Texts longer than ``most`` characters are counted in
    parts that end at a blank, so what they take doesn't grow with their length.
    """
    if all(len(text) <= most for text in texts):
        return _counted(texts)
    found = []
    for number, text in enumerate(texts):
        totals: Counter[int] = Counter()
        for part in _parts(text, most):
            _, grams, counts = _counted([part])
            totals.update(dict(zip(grams.tolist(), counts.tolist())))
        found += [(number, gram, totals[gram]) for gram in sorted(totals)]
    return tuple(np.array(found, dtype=np.int64).reshape(-1, 3).T)


def _parts(text: str, most: int) -> Iterator[str]:
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, min(start + most, len(text)))
        end = blank.end() if blank else len(text)
        yield text[start:end]
        start = end


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    seen = np.zeros(0x110000, dtype=bool)
    seen[points] = True
    letters = [p for p in np.flatnonzero(seen).tolist() if chr(p).isalpha()]
    number = np.zeros(0x110000, dtype=np.int64)  # 0: not a letter
    number[letters] = np.arange(1, len(letters) + 1)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    code = number[points]
    kept = code > 0
    kept[1:] |= code[:-1] > 0  # one blank after each word
    code, owner = np.append(0, code[kept]), np.append(-1, owner[kept])
    base, pad = len(letters) + 2, len(letters) + 1  # pad: an n-gram's unused places
    a, b, c = code[:-2], code[1:-1], code[2:]
    one = code > 0
    two = (code[:-1] > 0) | (code[1:] > 0)
    three = b > 0
    key = np.concatenate([
        ((owner[one] * base + pad) * base + pad) * base + code[one],
        (((np.maximum(owner[:-1], owner[1:]) * base + pad) * base + code[:-1]) * base + code[1:])[two],
        (((owner[1:-1] * base + a) * base + b) * base + c)[three]])
    key.sort()
    first = np.flatnonzero(np.diff(key, prepend=-1))
    counts = np.diff(first, append=len(key))
    key = key[first]
    point = np.array([ord(" "), *letters, 0], dtype=np.int64)
    gram = np.zeros(len(key), dtype=np.int64)
    for place in range(3):
        gram |= point[key % base] << (_POINT * place)
        key //= base
    return key, gram, counts


def learn_profiles(docs: DataFrame, length: int = 300) -> Profiles:
    """Profiles of the ``length`` most frequent n-grams of every language in ``docs``.

    All rows with a ``text`` and a ``lang`` are counted in full.  Counts are
    added up per task before the shuffle; only the profiles reach the driver.
    """
    def count(batches):
        held: list[pa.Table] = []

        def added(tables):
            return pa.concat_tables(tables).group_by(["lang", "gram"]).aggregate([("n", "sum")]).rename_columns(
                ["lang", "gram", "n"])

        for batch in by_text_size(batches, "text", _SLICE):
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_numpy(zero_copy_only=False)
            names, code = np.unique(langs.astype(str), return_inverse=True)
            owner, gram, n = ngram_counts(texts)
            held.append(pa.table({"lang": names[code[owner]].tolist(), "gram": gram, "n": n}))
            if sum(t.num_rows for t in held) > 1_000_000:
                held = [added(held)]
        if held:
            yield from added(held).to_batches()

    counts = (docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= length).toPandas()
    return Profiles({lang: (own["gram"].to_numpy(), own["rank"].to_numpy())
                     for lang, own in rows.sort_values(["lang", "gram"]).groupby("lang")}, length)


def nearest(profiles: Profiles, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Predicted language and score (0 to 1) of each text, ``und`` with 0 without a letter.

    The score is the share of the longest possible distance that the text stays
    away from; equally near languages are settled by name.
    """
    owner, gram, n = ngram_counts([t or "" for t in texts])
    langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    if not len(owner) or not profiles.ranked:
        return langs, scores
    order = np.lexsort((gram, -n, owner))
    owner, gram = owner[order], gram[order]
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    rank = np.arange(len(owner)) - np.repeat(start, np.diff(start, append=len(owner))) + 1
    top = rank <= profiles.length
    owner, gram, rank = owner[top], gram[top], rank[top]
    names, distances = sorted(profiles.ranked), []
    for name in names:
        keys, ranks = profiles.ranked[name]
        at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
        away = np.where(keys[at] == gram, np.abs(ranks[at] - rank), profiles.length)
        distances.append(np.bincount(owner, away, len(texts)))
    distances = np.array(distances)
    worst = np.bincount(owner, minlength=len(texts)) * profiles.length
    some = worst > 0
    langs[some] = np.array(names, dtype=object)[distances.argmin(axis=0)[some]]
    scores[some] = 1 - distances.min(axis=0)[some] / worst[some]
    return langs, scores


def language(text: Column, profiles: Profiles) -> Column:
    """Struct of the predicted ``lang`` of a whole text and its ``score``."""
    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        parts = [nearest(profiles, part["text"].to_pylist()) for part in by_text_size([batch], "text", _SLICE)]
        return pd.DataFrame({"lang": [x for lang, _ in parts for x in lang],
                             "score": [x for _, score in parts for x in score]})

    return predicted(text)
