"""Whiten embeddings: uncorrelated components of equal spread, largest deviations first.

The components are the right singular vectors of the centred rows X, found by
Golub-Kahan-Lanczos bidiagonalisation: products Xv and X'u take turns and each
new vector is made orthogonal to all earlier ones.  Spark forms both products of
a step in one pass over the rows.  A vector u has one entry for each row, so it is
never stored: it is X times a short vector, which is all that the driver keeps.
The singular vectors of the small bidiagonal matrix then give the components.

Entries are whole numbers, so sums, centred entries and deviations are exact
however far the entries lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import run_folder

_BLOCK = 4096  # rows of one matrix product
_TINY = 1e-13  # relative to the largest deviation: as good as zero in double precision
WHITENED = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"


def fixed_point(vector: str, steps: int, shift: int) -> Column:
    """``floor(steps * c) + shift`` for each component; null if the vector or any component is missing or not finite."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(value, lambda c: F.floor(c * steps) + F.lit(shift).cast("long")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` (a vector) over blocks of rows, added up by Spark for each position."""
    def measured(batches):
        total = sum(measure(_matrix(batch.slice(at, _BLOCK)))
                    for batch in batches for at in range(0, batch.num_rows, _BLOCK))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["position", "value"])

    sums = points.mapInArrow(measured, "position long, value double").groupBy("position").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def bidiagonalised(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, components: int,
                   ) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors, as rows.

    ``product(w)`` returns the squared length of Xw and X'(Xw).  Steps end when the
    wanted values have settled, after ``width`` steps at the latest.
    """
    random = np.random.default_rng(0)
    rights = np.empty((0, width))  # v
    lefts = np.empty((0, width))  # each u is X times its row
    images = np.empty((0, width))  # X'u
    matrix = np.zeros((width, width))

    def orthogonal(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - rights.T @ (rights @ vector)
        return vector

    right, link = orthogonal(random.normal(size=width)), 0.0
    right /= np.linalg.norm(right)
    for step in range(width):
        left = right - link * lefts[-1] if link else right
        square, image = product(left)
        overlap = lefts @ image  # of Xw with all earlier u
        left, image = left - overlap @ lefts, image - overlap @ images
        length = np.sqrt(max(square - overlap @ overlap, 0.0))
        rights = np.vstack([rights, right])
        largest = max(length, np.abs(matrix).max())
        if length <= _TINY * largest or not largest:
            length, left, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            left, image = left / length, image / length
        lefts, images = np.vstack([lefts, left]), np.vstack([images, image])
        matrix[step, step] = length
        if step + 1 == width:
            break
        rest = orthogonal(image)
        link = float(np.linalg.norm(rest))
        if link <= _TINY * largest:  # all directions linked to the start are found: start again in the others
            link, rest = 0.0, orthogonal(random.normal(size=width))
        else:
            small, values, _ = np.linalg.svd(matrix[:step + 1, :step + 1])
            if step >= components and (link * np.abs(small[-1, :components]) <= _TINY * values[0]).all():
                break
        matrix[step, step + 1] = link
        right = rest / np.linalg.norm(rest)
    size = len(rights)
    _, values, turned = np.linalg.svd(matrix[:size, :size])
    found = values[:components] > 1e-9 * values[0] if size else np.zeros(0, dtype=bool)
    return values[:components][found], (turned[:components] @ rights)[found]


def _whitened(vectors: DataFrame, width: int, components: int) -> DataFrame:
    """:func:`whitened` for vectors of one length."""
    spark, path = vectors.sparkSession, run_folder(vectors.sparkSession, "points")
    vectors.select("x").distinct().write.parquet(path)
    points = spark.read.parquet(path)
    exact = points.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col")).orderBy("pos").collect()
    sums, n = np.array([row[1] for row in exact], dtype=np.int64), exact[0][2]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            u = rows @ w
            return np.append(u @ rows, u @ u)

        *image, square = _summed(points, both)
        return square, np.array(image)

    values, rights = bidiagonalised(product, width, components)
    scaled = rights.T * (np.sqrt(n) / values)  # projects on the components, over their deviations

    def spread(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        white = rows @ scaled
        return np.append(white.T @ white, (rows * rows).sum())

    *covariance, total = _summed(points, spread)
    error = np.abs(np.array(covariance).reshape(2 * [len(values)]) / n - np.eye(len(values))).max(initial=0.0)

    def project(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                x = _matrix(part)
                apart = (n * x - sums).astype(object)  # squares outgrow 64 bits
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], pa.array(np.full(len(x), n)),
                     pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                     pa.array((centred(x) @ scaled).tolist(), pa.list_(pa.float64()))],
                    names=["vec_id", "n", "deviation", "whitened"])

    explained = F.array(*map(F.lit, (values ** 2 / total).tolist())).cast("array<double>")
    return vectors.mapInArrow(project, WHITENED).select(
        "*", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error``: one row per vector.

    ``vectors`` names a ``vec_id`` and ``x``, an array of whole numbers; rows whose
    ``x`` is null are left out.  The components are fitted on each distinct ``x``
    once, ``n`` in all.  ``whitened`` holds the projections on up to ``components``
    eigenvectors of their covariance, each over its standard deviation, and
    ``explained`` the eigenvectors' shares of the total variance.  ``deviation`` is
    the squared distance from the mean, times n squared.  ``identity_error`` is the
    largest entry of the whitened points' covariance minus the identity.

    Directions without any spread aren't components, so a single distinct vector
    has none.  Vectors of different lengths are whitened apart.  An empty table
    gives an empty result.
    """
    known = vectors.select(F.col("vec_id").cast("long"), "x").where(F.size("x") > 0)
    widths = [row[0] for row in known.select(F.size("x")).distinct().collect()]
    parts = [_whitened(known.where(F.size("x") == width), width, components) for width in widths]
    empty = f"{WHITENED}, explained array<double>, identity_error double"
    return reduce(DataFrame.unionByName, parts) if parts else vectors.sparkSession.createDataFrame([], empty)
