"""Whitening of embeddings: principal components scaled to unit variance, from an exact covariance.

Tasks add up products of whole numbers, so the scatter matrix has no rounding whatever the number of vectors. Its
characteristic polynomial is found modulo one prime in each task, its components one in each task; only results whose size
depends on the number of dimensions, never on that of vectors, come to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.spectrum import enough_primes, join_remainders, polynomial_modulo, positive_root, root_vector

EXACT = pa.decimal128(38, 0)


def rows_of(column: pa.Array, origin: np.ndarray) -> np.ndarray:
    """A matrix from lists of equal length, seen from ``origin``."""
    return column.flatten().to_numpy().reshape(len(column), -1) - origin


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size."""
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    if largest**2 * len(rows) < 1 << 53:  # doubles hold such sums exactly and multiply much faster
        doubles = rows.astype(np.float64)
        return (doubles.T @ doubles).astype(np.int64).astype(object)
    whole = rows.astype(object)
    return whole.T @ whole


def _in_each_task(items: list, spark: SparkSession, work: Callable[[int], list], columns: str) -> list:
    """``work(i)`` for the number of each item, one task each: a row of ``columns``, or none if the list is empty."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                if values := work(number):
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in values], names)

    return spark.range(0, len(items), 1, len(items)).mapInArrow(run, columns).collect() if items else []


def scatter(vectors: DataFrame, origin: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums of their components and of the products of components, all exact and seen from ``origin``.

    ``vectors`` has a column ``vector`` of arrays of longs, as many as ``origin`` has.
    """
    width = len(origin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A leading 1 in each vector turns its products into the count and the sums as well.
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = rows_of(batch.column("vector"), origin)
            total += exact_products(np.hstack([np.ones((len(rows), 1), np.int64), rows])) if len(rows) else 0
        above = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(above[0]), pa.array(above[1]), pa.array([Decimal(int(v)) for v in total[above]], EXACT)], ["i", "j", "total"])

    sums = vectors.select("vector").mapInArrow(run, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    products = np.zeros((width + 1, width + 1), object)
    for i, j, total in sums.collect():
        products[i, j] = products[j, i] = int(total)
    return int(products[0, 0]), products[0, 1:], products[1:, 1:]


def principal_components(spark: SparkSession, matrix: np.ndarray, most: int) -> list[tuple[Fraction, np.ndarray]]:
    """Up to ``most`` pairs of eigenvalue and unit eigenvector of a scatter matrix, by falling eigenvalue; zeros are left out."""
    primes = enough_primes(matrix)
    remainders = _in_each_task(primes, spark, lambda i: [i, polynomial_modulo(matrix, primes[i]).tolist()], "number long, remainders array<long>")
    polynomial = join_remainders({primes[r.number]: r.remainders for r in remainders})

    def find(rank: int) -> list:
        root = positive_root(polynomial, rank)
        return [rank, str(2 * root.low + 1), root.scale + 1, root_vector(matrix, root).tolist()] if root else []

    wanted = list(range(min(most, len(matrix))))
    found = _in_each_task(wanted, spark, find, "rank long, eigenvalue string, scale long, vector array<double>")
    return [(Fraction(int(r.eigenvalue), 2**r.scale), np.array(r.vector)) for r in sorted(found)]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's coordinates along the leading components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs. Returns ``vec_id``, ``component`` (from 1), ``n`` (vectors in
    the fit), ``deviation`` (sum over dimensions of ``(n*x - sum)**2``), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (the largest entry by which the covariance of ``whitened`` differs from the identity).

    Null and empty vectors take no part, nor do those of another length than most (the longer one, if two are equally
    common). Repeated rows and null ids count like any others. Components without variance are left out, so one vector, or
    equal ones only, give no rows. The work on the matrix grows with the fourth power of the number of dimensions, which
    suits a few hundred of them; the work on vectors is three passes over the table. Components may differ by up to ``2**62``.
    """
    spark = vectors.sparkSession
    common = vectors.filter("size(vector) > 0").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 1
    fit = vectors.filter(F.size("vector") == width).select("vec_id", "vector")
    # No result depends on the origin. One of the vectors keeps the numbers small, and so within what doubles hold exactly.
    first = fit.first()
    origin = np.array(first.vector if first else [0])
    n, sums, products = scatter(fit, origin)
    matrix = n * products - np.outer(sums, sums)
    found = principal_components(spark, matrix, components) if n else []
    trace = int(np.trace(matrix))
    explained = np.array([float(value / trace) for value, _ in found])
    # The matrix is n * n times the covariance.
    weights = np.array([vector * (n / sqrt(value)) for value, vector in found]).reshape(-1, width).T
    mean = np.array([float(Fraction(int(total), n)) for total in sums]) if n else np.zeros(width)
    count = len(found)

    def project(batch: pa.RecordBatch) -> np.ndarray:
        return (rows_of(batch.column("vector"), origin) - mean) @ weights

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            rows = np.hstack([np.ones((batch.num_rows, 1)), project(batch)]) if batch.num_rows else np.zeros((0, count + 1))
            total += rows.T @ rows
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "total"])

    error = 0.0
    if count:
        covariance = np.zeros((count + 1, count + 1))
        for i, j, total in fit.mapInArrow(spread, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
            covariance[i, j] = total / n
        error = float(np.abs(covariance[1:, 1:] - np.outer(covariance[0, 1:], covariance[0, 1:]) - np.eye(count)).max())

    def deviations(rows: np.ndarray) -> pa.Array:
        largest = n * max(abs(int(rows.max())), abs(int(rows.min()))) + max(abs(int(total)) for total in sums)
        if largest**2 * width < 1 << 63:
            return pa.array(((n * rows - sums.astype(np.int64)) ** 2).sum(1)).cast(EXACT)
        return pa.array([Decimal(int(v)) for v in ((n * rows.astype(object) - sums) ** 2).sum(1)], EXACT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            if not size or not count:
                continue
            each = np.repeat(np.arange(size), count)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                pa.array(np.full(size * count, n)),
                deviations(rows_of(batch.column("vector"), origin)).take(pa.array(each)),
                pa.array(project(batch).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * count, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return fit.mapInArrow(run, schema)
