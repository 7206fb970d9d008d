"""Compare rows of neighbouring cells tile by tile.

Rows carry an integer ``cell``; only rows of cells named as neighbours are
compared.  Each cell is cut into tiles of bounded size, tiles meet by an
equi-join on the cell, and numpy compares a whole pair of tiles at once.  No
pair of rows is ever emitted: a compared pair of tiles returns, for each row
that found a partner, how many copies it linked to and the smallest id in its
linked group.  A cell that holds a large part of all rows becomes many tiles,
which Spark spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS = "id long, root long, copies long"


def tiles(rows: DataFrame, values: list[str], size: int) -> DataFrame:
    """``cell, tile`` and one array per value column, about ``size`` rows to a tile."""
    parts = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("_parts"))
    return (rows.join(parts, "cell").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("_parts")))
            .groupBy("cell", "tile").agg(F.collect_list(F.struct(*values)).alias("rows")))


def linked_groups(hits: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a hit matrix, the smallest id that each row is linked to, directly or not."""
    i, j = np.nonzero(hits)
    left, right = left.copy(), right.copy()
    while True:
        before = left.copy(), right.copy()
        np.minimum.at(left, i, right[j])
        np.minimum.at(right, j, left[i])
        if (before[0] == left).all() and (before[1] == right).all():
            return left, right


def compared(pairs: DataFrame, hits: Callable[[dict, dict], np.ndarray]) -> DataFrame:
    """Links found in pairs of tiles (columns ``rows`` and ``others``), see the module text.

    ``hits`` gets the value columns of both tiles as numpy arrays, by name, and
    returns the matrix of linked rows.  ``copies`` adds up, for each row of
    ``rows``, the ``copies`` of its partners (0 where tiles carry none).
    """
    def columns(tile: pa.Scalar) -> dict[str, np.ndarray]:
        values = tile.values
        out = {}
        for name in (field.name for field in values.type):
            column = values.field(name)
            if pa.types.is_list(column.type):
                width = len(column[0])
                out[name] = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            else:
                out[name] = column.to_numpy(zero_copy_only=False)
        return out

    def compare(batches):
        for batch in batches:
            found = []
            for a, b in zip(batch["rows"], batch["others"]):
                a, b = columns(a), columns(b)
                matrix = hits(a, b)
                if matrix.any():
                    left, right = linked_groups(matrix, a["id"], b["id"])
                    rows, cols = matrix.any(axis=1), matrix.any(axis=0)
                    copies = matrix[rows] @ b["copies"] if "copies" in b else np.zeros(rows.sum(), dtype=np.int64)
                    found.append((a["id"][rows], left[rows], copies))
                    moved = cols & (right != b["id"])
                    found.append((b["id"][moved], right[moved], np.zeros(moved.sum(), dtype=np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                                 names=["id", "root", "copies"])

    return pairs.select("rows", "others").mapInArrow(compare, LINKS)
