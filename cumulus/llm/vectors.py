"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and split into halves.  Each half has its own
small codebook, and the pair of nearest codewords names a cell of the product
grid, so k codewords a half give k * k cells.  A vector looks for partners in
the cells nearest to it first (the multi-sequence order: cells sorted by how far
the vector would have to move to enter them) until the cells it visited hold a
partner at the threshold with the target probability.  Every candidate is then
verified by its exact cosine in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tiles import compared, tiles
from cumulus.operators.components import link_components
from cumulus.session import shared_root

_BLOCK = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves and the squared move that reaches the target recall."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The cell of each vector, and all cells to visit for it, nearest first."""
        width = vectors.shape[1] // 2
        a, b = moves(vectors[:, :width], self.first), moves(vectors[:, width:], self.second)
        total = (a[:, :, None] + b[:, None, :]).reshape(len(vectors), -1)
        order = np.argsort(total, axis=1, kind="stable")
        near = np.take_along_axis(total, order, axis=1) <= self.reach
        return order[:, 0], [o[n] for o, n in zip(order, near)]


def moves(half: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distance from each vector to the border of each codeword's region (0 for its own)."""
    gaps = ((half[:, None, :] - codebook[None]) ** 2).sum(axis=2)
    own = gaps.argmin(axis=1)
    apart = np.sqrt(((codebook[:, None, :] - codebook[None]) ** 2).sum(axis=2))[own]
    border = (gaps - gaps.min(axis=1, keepdims=True)) / np.maximum(2 * apart, 1e-12)
    border[np.arange(len(half)), own] = 0
    return border ** 2


def _codebook(points: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Plain k-means; a codeword that loses all its points keeps its place."""
    words = points[random.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = (words ** 2).sum(axis=1) - 2 * points @ words.T
        own = nearest.argmin(axis=1)
        count = np.bincount(own, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, own, points)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return words


def fit(sample: np.ndarray, vectors: int, threshold: float, recall: float = 0.999,
        per_cell: int = 256) -> MultiIndex:
    """Fit codebooks for about ``per_cell`` of ``vectors`` in a cell, and the reach for the target recall.

    The reach comes from trial partners: sampled vectors turned in a random
    direction until their cosine is exactly the threshold, the hardest partners
    there are.  ``recall`` of them must lie in a visited cell.
    """
    random = np.random.default_rng(0)
    distinct = np.unique(sample, axis=0)
    size = int(np.clip(round((vectors / per_cell) ** 0.5), 1, max(1, len(distinct) // 32)))
    width = sample.shape[1] // 2
    first, second = (_codebook(part, size, random) for part in (distinct[:, :width], distinct[:, width:]))
    trial = distinct[random.choice(len(distinct), min(len(distinct), _BLOCK), replace=False)]
    turn = random.normal(size=trial.shape)
    turn -= (turn * trial).sum(axis=1, keepdims=True) * trial
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    partner = threshold * trial + (1 - threshold ** 2) ** 0.5 * turn
    rows = np.arange(len(trial))
    needed = sum(moves(trial[:, part], words)[rows, moves(partner[:, part], words).argmin(axis=1)]
                 for part, words in ((slice(None, width), first), (slice(width, None), second)))
    return MultiIndex(first, second, float(np.quantile(needed, recall)) + 1e-12)


def unit_vector(embedding) -> np.ndarray | None:
    """The vector at length one in double precision; None if it has no direction."""
    if embedding is None or len(embedding) == 0:
        return None
    vector = np.array(embedding, dtype=float)  # null components become NaN
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest
    return vector / np.linalg.norm(vector)


def _unit(embedding: str) -> Column:
    @F.pandas_udf("array<double>")
    def units(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(unit_vector)

    return units(embedding)


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.999,
                    sample: int = 20_000, tile: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per vector.

    Vectors with a cosine of at least ``threshold`` are linked; ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable through links, and ``kept`` marks that vector.  Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of another length than most.  Equal vectors are
    compared once and counted in full.  The codebooks are fitted on at most
    ``sample`` vectors; all vectors are indexed.
    """
    shared_root(embeddings.sparkSession)
    units = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), _unit("embedding").alias("unit"))
    width = units.groupBy(F.size("unit").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    if width is None:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    distinct = (units.where(F.size("unit") == width.n).groupBy("unit")
                .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                .where(F.col("id").isNotNull()).checkpoint())
    count = distinct.count()
    chosen = distinct.orderBy(F.xxhash64("id")).limit(sample).select("unit").toPandas()["unit"]
    index = fit(np.array(chosen.tolist()), count, threshold, recall)

    def assign(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                own, visits = index.cells(part["unit"].flatten().to_numpy().reshape(part.num_rows, -1))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["copies"], part["unit"], pa.array(own.astype(np.int64)),
                     pa.array(visits, pa.list_(pa.int64()))], names=["id", "copies", "unit", "cell", "visits"])

    placed = distinct.select("id", "copies", "unit").mapInArrow(
        assign, "id long, copies long, unit array<double>, cell long, visits array<long>").checkpoint()
    values = ["id", "copies", "unit"]
    seekers = placed.select(*values, F.explode("visits").alias("cell"))
    pairs = (tiles(seekers, values, tile).join(
        tiles(placed.drop("visits"), values, tile).select("cell", F.col("rows").alias("others")), "cell"))

    def hits(a: dict, b: dict) -> np.ndarray:
        return a["unit"] @ b["unit"].T >= threshold

    links = compared(pairs, hits).checkpoint()
    counts = links.groupBy("id").agg(F.sum("copies").alias("near"))
    groups = link_components(links, "id", "root").withColumnRenamed("node", "id")
    labelled = (distinct.join(counts, "id", "left").join(groups, "id", "left")
                .select("unit", "near", F.coalesce("component", "id").alias("component")))
    return (units.join(labelled, "unit", "left")
            .select("vec_id", F.coalesce(F.col("near") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
