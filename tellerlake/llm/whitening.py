"""Whitening embeddings: components without correlation and with variance 1.

Components of the vectors become whole numbers (1/256 steps), so all sums are
exact.  The covariance comes from squares alone, by polarisation: tasks add up
the squared centred values of every dimension and of the sum of every two
dimensions; what the square of a sum has beyond the two single squares is twice
their covariance.  The matrix, whose size is fixed by the number of dimensions,
is assembled and decomposed by the caller; every vector is then projected.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved, tidy

STEPS = 256
#: Bits of a value that are squared at once, and rows whose squares one 64-bit sum can hold.
LIMB, ROWS = 24, 1024
MASK = (1 << LIMB) - 1


def _steps(size: int):
    """Usable vectors of ``size`` components as whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
            c = pc.list_flatten(column.take(pa.array(at))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(c).all(1)
            x = np.floor(STEPS * c[good])
            if np.abs(x).max(initial=0) >= 2.0**53:
                raise OverflowError("embedding components have to be below 2**45")
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(at[good])), pa.array([row.tobytes() for row in x.astype(np.int64)], pa.binary())], ["vec_id", "x"])
    return run


def _rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for k in range(0, whole.num_rows, ROWS):
            batch = whole.slice(k, ROWS)
            yield batch, np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(-1, size)


def _exact(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def _sums(size: int):
    """Number of vectors, and sum and largest size of each dimension, per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, most = 0, np.zeros(size, object), np.zeros(size, np.int64)
        for _, x in _rows(batches, size):
            n += len(x)
            total += x.sum(0)
            most = np.maximum(most, np.abs(x).max(0))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()), _exact(total), pa.array(most)],
                                         ["dimension", "n", "total", "most"])
    return run


def squares(z: np.ndarray, limbs: int) -> list[tuple[int, np.ndarray]]:
    """Squares of whole numbers of up to ``limbs`` * LIMB bits, in 64-bit parts: (shift, part), to be added up as part << shift."""
    parts = [z >> (LIMB * k) if k == limbs - 1 else (z >> (LIMB * k)) & MASK for k in range(limbs)]
    return [(LIMB * (a + b), parts[a] * parts[b] * (1 + (a != b))) for a in range(limbs) for b in range(a, limbs)]


def _polarised(n: int, total: np.ndarray, limbs: int):
    """Sums of squared centred values, for each dimension and each sum of two, per task."""
    size = len(total)
    first, second = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros(len(first), object)
        for _, x in _rows(batches, size):
            z = x * n - total
            at = 0
            for k in range(size):
                both = z[:, k:] + z[:, k:k + 1]
                both[:, 0] = z[:, k]
                for shift, part in squares(both, limbs):
                    added[at:at + size - k] += part.sum(0).astype(object) << shift
                at += size - k
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()), _exact(added)], ["i", "j", "squares"])
    return run


def _project(n: int, total: np.ndarray, axes: np.ndarray, limbs: int):
    """Each vector on the scaled axes, with the exact sum of its squared centred values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _rows(batches, len(total)):
            z = x * n - total
            parts = [part.sum(1).astype(object) << shift for shift, part in squares(z, limbs)]
            made = (z / n) @ axes
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _exact(sum(parts)), pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * axes.shape[1], pa.int32()), pa.array(made.reshape(-1)))], ["vec_id", "deviation", "whitened"])
    return run


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products of the projections, per task."""
    total = None
    for batch in batches:
        if batch.num_rows:
            w = pc.list_flatten(batch.column("whitened")).to_numpy().reshape(batch.num_rows, -1)
            total = w.T @ w if total is None else total + w.T @ w
    if total is not None:
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.reshape(-1), pa.int32()), pa.array(j.reshape(-1), pa.int32()), pa.array(total.reshape(-1))], ["i", "j", "product"])


@tidy
def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable row of ``vectors`` and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    A vector's value is its projection on the component, over the component's
    standard deviation; components count from 1 by falling variance, as many as
    there are dimensions at most.  The model is fitted on the ``n`` vectors that
    differ in steps of 1/256.  ``deviation`` is the exact sum of (n * x - sum of
    x) squared over the dimensions, ``explained`` the component's share of all
    variance and ``identity_error`` how far the covariance of the results is
    from the identity.  A component without variance has NULL for the three
    last.  Vectors that are NULL, hold NULL or non-finite entries or have
    another length than most are left out; a NULL or repeated vec_id is not.
    """
    one = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usual = one.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = usual["size"]
    placed = saved(one.mapInArrow(_steps(size), "vec_id bigint, x binary"), "steps")
    fit = saved(placed.select("x").distinct(), "distinct")
    sums = fit.mapInArrow(_sums(size), "dimension int, n bigint, total decimal(38,0), most bigint").groupBy("dimension").agg(
        F.sum("n"), F.sum("total"), F.max("most")).orderBy("dimension").collect()       # one row per dimension
    if not sums or not sums[0][1]:
        return vectors.sparkSession.createDataFrame([], schema)
    n, total = sums[0][1], [int(s[2]) for s in sums]
    bits = (4 * n * max(s[3] for s in sums)).bit_length()
    if bits > 62:
        raise OverflowError("too many vectors for components of this size")
    limbs, total = bits // LIMB + 1, np.array(total, np.int64)
    added = fit.mapInArrow(_polarised(n, total, limbs), "i int, j int, squares decimal(38,0)").groupBy("i", "j").agg(
        F.sum("squares").alias("squares")).collect()                                    # one row per pair of dimensions
    of = {(r.i, r.j): int(r.squares) for r in added}
    cov = np.zeros((size, size))
    for (i, j), s in of.items():
        cov[i, j] = cov[j, i] = float(Fraction(s if i == j else s - of[i, i] - of[j, j], (1 if i == j else 2) * n**3))
    value, axes = np.linalg.eigh(cov)
    value, axes = value[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1, 1)       # the largest entry is positive
    varied = value > size * np.finfo(float).eps * max(float(value[0]), 0.0)
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, value, 1)), 0)
    project = lambda df: df.mapInArrow(_project(n, total, scaled, limbs), "vec_id bigint, deviation decimal(38,0), whitened array<double>")
    products = project(fit.select(F.lit(0).cast("bigint").alias("vec_id"), "x")).mapInArrow(_products, "i int, j int, product double").groupBy("i", "j").agg(
        F.sum("product").alias("product")).collect()                                    # one row per pair of components
    errors = [abs(p.product / n - (p.i == p.j)) for p in products if varied[p.i] and varied[p.j]]
    trace = float(np.trace(cov))
    known = F.element_at(F.array(*[F.lit(bool(v)) for v in varied]), F.col("component"))
    share = F.element_at(F.array(*[F.lit(float(v) / trace if trace else 0.0) for v in value]), F.col("component"))
    each = project(placed).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).withColumn("component", F.col("at") + 1)
    return each.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", F.when(known, F.col("value")).alias("whitened"),
                       F.when(known, share).alias("explained"), F.when(known, F.lit(max(errors, default=0.0))).alias("identity_error"))
