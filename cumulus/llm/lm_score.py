"""Language-model scores of documents by stupid backoff, computed with joins.

The corpus is its own language model: tables of word and word-pair counts,
partitioned by hash.  Each document is scored with the counts of all other
documents, so a text does not vouch for itself.

Word pairs hardly ever repeat, so one row for each would take several times the
corpus in shuffles.  Instead, documents are dealt into parts of a few megabytes
of text.  A part counts its own n-grams and sends each hash bucket one block of
them; common n-grams thus travel once per part, however many documents use them.
A bucket adds up the blocks and answers each with the counts elsewhere.  Joined to
its answers, a part scores its documents.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = 4_000_000  # bytes of text counted together
_BUCKET = 24_000_000  # bytes of text whose n-grams share a bucket: a few million of them
_LOW = 6  # bytes of a hash kept within its bucket; of its millions of n-grams, one in 50 million is taken for another
_ALL = np.uint64(1)  # stands for all words, so that their total is counted like an n-gram


def _hashes(text: str | None) -> np.ndarray:
    words = (text or "").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), dtype="<u8", count=len(words))


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it; none for the first word."""
    return (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[1:] + (words[:-1] >> np.uint64(29)))


class _Part:
    """The n-grams of some documents: ``keys`` in the order of their buckets, and their ``counts``."""

    def __init__(self, texts: list[str | None], buckets: int):
        self.words = [_hashes(text) for text in texts]
        self.sizes = np.array([len(words) for words in self.words])
        grams = [part for words in self.words for part in (words, _pairs(words))]
        keys, self.places, counts = np.unique(np.concatenate([[_ALL], *grams]).astype("<u8"),
                                              return_inverse=True, return_counts=True)
        counts[self.places[0]] = self.sizes.sum()
        bucket = (keys >> np.uint64(8 * _LOW)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        self.places = np.argsort(order)[self.places]
        self.keys, self.counts, self.buckets = keys[order], counts[order], bucket[order].astype(np.int64)

    def blocks(self) -> list[tuple[int, bytes, bytes]]:
        """(bucket, low bytes of the keys, counts) for each bucket."""
        buckets, starts = np.unique(self.buckets, return_index=True)
        low = self.keys.view(np.uint8).reshape(-1, 8)[:, :_LOW]
        return [(int(bucket), low[a:b].tobytes(), self.counts[a:b].astype("<i8").tobytes())
                for bucket, a, b in zip(buckets, starts, [*starts[1:], len(self.keys)])]

    def scores(self, elsewhere: np.ndarray, backoff: float) -> list[float | None]:
        """Mean log-score of each document, given the counts of all keys in other parts."""
        everywhere, at, found = self.counts + elsewhere, 1, []
        total = everywhere[self.places[0]]
        for size in self.sizes.tolist():
            if not size:
                found.append(None)
                continue
            words, pairs = self.places[at:at + size], self.places[at + size:at + 2 * size - 1]
            at += 2 * size - 1
            uses, known = (_others(everywhere, places) for places in (words, pairs))
            share = np.log(np.maximum(uses, 0.5) / max(total - size, 1))
            share[1:] += math.log(backoff)
            seen = known > 0
            share[1:][seen] = np.log(known[seen] / np.maximum(uses[:-1], known)[seen])
            found.append(float(share.mean()))
        return found


def _others(everywhere: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often other documents use each n-gram of one document."""
    _, at, own = np.unique(places, return_inverse=True, return_counts=True)
    return everywhere[places] - own[at]


def _answers(blocks: pa.Table) -> pa.Table:
    """For each block of a bucket, the counts of its keys in all other blocks."""
    low = np.frombuffer(b"".join(blocks["keys"].to_pylist()), dtype=np.uint8).reshape(-1, _LOW)
    keys = np.zeros((len(low), 8), dtype=np.uint8)
    keys[:, :_LOW] = low
    counts = np.frombuffer(b"".join(blocks["counts"].to_pylist()), dtype="<i8")
    _, at = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    totals = np.zeros(at.max() + 1, dtype=np.int64)
    np.add.at(totals, at, counts)
    ends = np.cumsum([len(block) // 8 for block in blocks["counts"].to_pylist()])
    elsewhere = [part.astype("<i8").tobytes() for part in np.split(totals[at] - counts, ends[:-1])]
    return pa.table({"part": blocks["part"], "bucket": blocks["bucket"], "elsewhere": pa.array(elsewhere, pa.binary())})


def scores(docs: DataFrame, backoff: float = 0.4) -> DataFrame:
    """``doc_id, n_words, score``: mean log-score of a document's words, higher is more usual.

    A word that follows another in some other document scores count(pair) /
    count(first word) there; otherwise ``backoff`` times its share of all words in
    other documents.  A document's first word scores its plain share.  Words that no
    other document has count as seen half a time.  No score is above 0.  Null, empty
    and blank texts have no words and a null score.  Every row is a document of its own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = size // _PART + 1, size // _BUCKET + 1
    dealt = docs.select(F.col("doc_id").cast("long"), "text",
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))

    def ask(part: pa.Table) -> pa.Table:
        bucket, keys, counts = zip(*_Part(part["text"].to_pylist(), buckets).blocks())
        number = pa.array([part["part"][0].as_py()] * len(bucket), pa.int64())
        return pa.table({"part": number, "bucket": pa.array(bucket, pa.int64()), "keys": pa.array(keys, pa.binary()),
                         "counts": pa.array(counts, pa.binary())})

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        counted = _Part(part["text"].to_pylist(), buckets)
        elsewhere = b"".join(answers.sort_by("bucket")["elsewhere"].to_pylist())
        return pa.table({"doc_id": part["doc_id"], "n_words": pa.array(counted.sizes, pa.int64()),
                         "score": pa.array(counted.scores(np.frombuffer(elsewhere, dtype="<i8"), backoff), pa.float64())})

    asked = dealt.groupBy("part").applyInArrow(ask, "part long, bucket long, keys binary, counts binary")
    answered = asked.groupBy("bucket").applyInArrow(_answers, "part long, bucket long, elsewhere binary")
    return dealt.groupBy("part").cogroup(answered.groupBy("part")).applyInArrow(score, "doc_id long, n_words long, score double")
