"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of all word shingles of a text.  Similar texts differ in few bits.

Fingerprints are compared exactly, not sampled or banded.  Two fingerprints
that differ in at most ``radius`` bits cannot have population counts that differ
by more, and the same holds for the counts of their parts added up.  So the
counts of equal parts of the fingerprint form a cell, only cells within the
radius of each other are compared, and numpy settles a pair of tiles with
exclusive-or and bit counts.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tiles import compared, tiles
from cumulus.operators.components import link_components
from cumulus.session import shared_root

_CELL = 100  # counts of a part are at most 64, so two decimal digits each


def fingerprint_text(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a whole text as a signed integer (0 when it has no word).

    Words are split at ASCII white space after lower-casing A-Z.  Texts with fewer
    words than a shingle count as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return computed(text)


def _cell(value: Column, parts: int) -> Column:
    width = 64 // parts
    masked = [F.shiftrightunsigned(value, width * i).bitwiseAND(F.lit((1 << width) - 1 if parts > 1 else -1))
              for i in range(parts)]
    return sum((F.bit_count(part).cast("long") * _CELL ** i for i, part in enumerate(masked)), F.lit(0).cast("long"))


def _neighbours(parts: int, radius: int) -> list[int]:
    """Cell differences within the radius; of each difference and its opposite only one."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, s)) <= radius]
    return sorted(d for s in steps if (d := sum(x * _CELL ** i for i, x in enumerate(s))) >= 0)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, tile: int = 1024) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable through links.  Null,
    empty and blank texts share the fingerprint 0 and are linked like any
    other.  Rows with a null ``doc_id`` keep the component of their equals.
    """
    shared_root(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("long"), fingerprint("text", shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    known = distinct.where(F.col("id").isNotNull())
    # More parts leave fewer pairs to compare, but more cells: take as many as keep tiles filled.
    parts = 2 if known.count() < 2_000_000 else 4
    cut = tiles(known.withColumn("cell", _cell(F.col("fingerprint"), parts)), ["id", "fingerprint"], tile)
    steps = F.explode(F.array(*map(F.lit, _neighbours(parts, radius))))
    others = (cut.select("*", steps.alias("_step"))
              .select((F.col("cell") - F.col("_step")).alias("cell"), "_step",
                      F.col("tile").alias("_tile"), F.col("rows").alias("others")))
    pairs = cut.join(others, "cell").where((F.col("_step") > 0) | (F.col("tile") <= F.col("_tile")))

    def hits(a: dict, b: dict) -> np.ndarray:
        return np.bitwise_count(a["fingerprint"][:, None] ^ b["fingerprint"][None, :]) <= radius

    links = compared(pairs, hits)
    groups = link_components(links, "id", "root").withColumnRenamed("node", "id")
    labelled = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
