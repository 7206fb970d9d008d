"""Shift-resistant document fingerprints by content-defined chunking.

A rolling gear hash over the bytes of a text decides where chunks end, so an
edit changes the chunks around it and leaves all others as they were, wherever
they move to.  Chunking is normalised: before the normal chunk size a boundary
needs more zero bits than after it, which keeps sizes close together.  The
fingerprint of a text is its set of chunk digests with their lengths, and the
containment of one text in another is the length of the chunks they share,
relative to the length of all its chunks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.batches import by_text_size

_LEAST, _NORMAL, _MOST = 16, 48, 240  # chunk sizes in bytes
_STRICT, _LOOSE = np.uint32(0xFE000000), np.uint32(0xF0000000)  # seven and four zero bits
_WINDOW = 32  # bytes that a 32-bit gear hash remembers

#: One pseudo-random 32-bit number per byte value, and 0 for the padding between texts.
GEAR = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:4], "little") for b in range(256)] + [0],
                dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every position: h = 2 * h + GEAR[byte], modulo 2**32."""
    h = GEAR[data]
    span = 1
    while span < _WINDOW:  # each step doubles how many bytes a hash covers
        h[span:] += h[:-span] << np.uint32(span)
        span *= 2
    return h


def chunk_ends(strict: list[int], loose: list[int], start: int, end: int) -> list[int]:
    """Ends of the chunks of a text at ``start:end``, given all boundary positions of either kind."""
    ends, s, w = [], 0, 0
    while end - start > _LEAST:
        s = bisect_left(strict, start + _LEAST, s)
        stop = strict[s] if s < len(strict) else end
        if stop >= start + _NORMAL:
            w = bisect_left(loose, start + _NORMAL, w)
            stop = loose[w] if w < len(loose) else end
        start = min(stop, start + _MOST, end)
        ends.append(start)
    if start < end:
        ends.append(end)
    return ends


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: its distinct chunks, each as 8 hex digits of digest and 2 of length.

    Equal texts have equal fingerprints; the empty text has the empty one.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    starts = np.cumsum([0, *(len(e) + _WINDOW for e in encoded)])
    data = np.full(starts[-1], 256, dtype=np.uint16)
    for start, text in zip(starts.tolist(), encoded):
        data[start:start + len(text)] = np.frombuffer(text, dtype=np.uint8)
    h = gear_hashes(data)
    loose = np.flatnonzero((h & _LOOSE) == 0) + 1
    strict = loose[(h[loose - 1] & _STRICT) == 0]
    digest, out = xxhash.xxh32_intdigest, []
    for start, text in zip(starts.tolist(), encoded):
        own = [x[np.searchsorted(x, start):np.searchsorted(x, start + len(text))] - start for x in (strict, loose)]
        at, chunks = 0, {}
        for end in chunk_ends(own[0].tolist(), own[1].tolist(), 0, len(text)):
            chunks[f"{digest(text[at:end]):08x}{end - at:02x}"] = None
            at = end
        out.append("".join(chunks))
    return out


def containment(fingerprint: str, other: str) -> float:
    """Share of a text's distinct chunks, by length, that the other text has too (1 for an empty text in an empty one)."""
    if fingerprint == other:
        return 1.0
    chunks = {fingerprint[i:i + 10] for i in range(0, len(fingerprint), 10)}
    shared = chunks & {other[i:i + 10] for i in range(0, len(other), 10)}
    return sum(int(c[8:], 16) for c in shared) / max(1, sum(int(c[8:], 16) for c in chunks))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def beside_successor(docs: DataFrame, buckets: int) -> DataFrame:
    """``bucket, guest, doc_id, text`` in an order that puts each document before its successor.

    The successor is the next document by descending ``doc_id`` (null comes last,
    repeated ids are ordered by text), and the first one after the last.  Buckets
    are ranges of ``doc_id`` between quantiles.  The first document of a bucket
    also goes to the end of the bucket before it, flagged ``guest``, as it
    succeeds that bucket's last.  So every text is shuffled about once, and only
    two ids per bucket reach the driver.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ids = rows.select(F.coalesce("doc_id", F.lit(lowest)).alias("key"))
    cuts = np.unique(ids.approxQuantile("key", [i / buckets for i in range(1, buckets)], 0.2 / buckets) or [0.0])
    guests: dict[int, int] = {}

    def placed(key: Column) -> Column:
        @F.pandas_udf("bucket long, guest_of long")
        def place(keys: pd.Series) -> pd.DataFrame:
            return pd.DataFrame({"bucket": np.searchsorted(cuts, keys.to_numpy()).astype("int64"),
                                 "guest_of": keys.map(guests).astype("Int64")})

        return place(key)

    firsts = sorted(ids.select(placed(F.col("key"))["bucket"].alias("bucket"), "key")
                    .groupBy("bucket").agg(F.max("key")).collect())
    guests.update({key: before for (_, key), (before, _) in zip(firsts, firsts[1:] + firsts[:1])})
    own = F.struct(F.col("at.bucket").alias("bucket"), F.lit(False).alias("guest"))
    other = F.struct(F.col("at.guest_of").alias("bucket"), F.lit(True).alias("guest"))
    seats = F.filter(F.array(own, other), lambda seat: seat["bucket"].isNotNull())
    return (rows.withColumn("key", F.coalesce("doc_id", F.lit(lowest))).withColumn("at", placed(F.col("key")))
            .select(F.inline(seats), "key", "doc_id", "text").repartition("bucket")
            .sortWithinPartitions("bucket", "guest", F.desc("key"), "text").drop("key"))


def fingerprint_report(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how much of it others contain.

    The edited copy ends in a passage of the next document by descending
    ``doc_id``.  ``near_edited`` and ``near_next`` are the shares of the document
    that its edited copy and the next document contain.  Null texts are empty;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def report(batches):
        held: list[tuple] = []
        for batch in by_text_size(batches, "text"):
            rows = held + list(zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "guest"))))
            held = rows[-1:]
            texts = [text for _, text, _ in rows]
            prints = fingerprints(texts)
            edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
            out = [(doc_id, len(text), hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest(), own, other,
                    containment(own, other), containment(own, following))
                   for (doc_id, text, guest), new, own, other, following
                   in zip(rows, edited, prints, fingerprints(edited), prints[1:]) if not guest]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _REPORT.types)],
                                                 schema=_REPORT)

    return beside_successor(docs, buckets).mapInArrow(
        report, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


_REPORT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])
