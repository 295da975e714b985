"""Whitening of embeddings by their exact principal components.

Entries are rounded to whole numbers, so the scatter matrix is exact at any
number of rows. Its characteristic polynomial is computed modulo many primes
and put together by the Chinese remainder theorem. All its roots are real, so
sign changes of its coefficients count the roots above a value, and halving
intervals finds each root to high precision. One step of inverse iteration
with long fixed-point numbers then gives the root's component.

Spark adds up the scatter and spreads primes, components and rows over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.store import written

#: Entries are multiples of 1 / STEPS; larger ones than LIMIT / STEPS count as that.
STEPS, LIMIT = 64, 1 << 50
LIMB = 20
BATCH_ROWS = 4096
#: Bits after the point of the eigenvalues of the scatter, and of factors in elimination.
ROOT_BITS, FACTOR_BITS = 192, 512
WHOLE = pa.decimal128(38, 0)


def steps_of(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of whole steps."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * STEPS), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size: numbers are cut into limbs whose float products are exact."""
    signs, sizes, limbs = np.sign(rows), np.abs(rows), []
    while not limbs or sizes.any():
        limbs.append((signs * (sizes & ((1 << LIMB) - 1))).astype(np.float64))
        sizes = sizes >> LIMB
    pairs = ((a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j) for i, a in enumerate(limbs) for j, b in enumerate(limbs))
    return sum(pairs)


def added_up(rows: DataFrame, column: str, width: int, products, kind: pa.DataType) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of ``rows``, sums of their vectors and sums of the vectors' products, added up by Spark."""
    upper = np.triu_indices(width)

    def add(batches):
        count, sums, total = 0, 0, 0
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                found = products(batch.column(0).slice(at, BATCH_ROWS))
                count, sums, total = (a + b for a, b in zip((count, sums, total), found))
        if count:
            cells = [count, *sums, *total[upper]]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int64()), pa.array(cells, kind)], ["cell", "value"])

    name = "double" if pa.types.is_floating(kind) else "decimal(38,0)"
    cells = rows.select(column).mapInArrow(add, f"cell long, value {name}").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in cells.orderBy("cell").collect()], dtype=object)
    values = values.astype(np.float64) if name == "double" else np.array([int(v) for v in values], dtype=object)
    total = np.zeros((width, width), dtype=values.dtype)
    total[upper] = total.T[upper] = values[1 + width :]
    return int(values[0]), values[1 : 1 + width], total


# The characteristic polynomial ------------------------------------------------


def is_prime(n: int) -> bool:
    """Miller-Rabin test, exact for odd numbers from 63 to 2**32."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    return all(
        (x := pow(a, n - 1 >> twos, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1)) for a in (2, 7, 61)
    )


def primes_beyond(product: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``product``."""
    found, n = [], (1 << 31) - 1
    while product:
        if is_prime(n):
            found.append(n)
            product //= n
        n -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo the prime ``p``.

    The matrix is brought to Hessenberg form by similar matrices; the
    polynomials of its leading blocks then follow from one another.
    """
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if below[0]:
            swap = [k + below[0], k]
            h[[k, swap[0]]] = h[swap]
            h[:, [k, swap[0]]] = h[:, swap]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), dtype=np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        factors, path = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            factors[i] = int(h[i, k]) * path % p
            path = path * int(h[i, i - 1]) % p if i else path
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (polynomials[k + 1] - (factors[:, None] * polynomials[: k + 1] % p).sum(axis=0)) % p
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a symmetric matrix of whole numbers without negative eigenvalues.

    By the inequality of means, no coefficient exceeds (1 + trace / size) ** size.
    """
    size, trace = len(scatter), int(np.trace(scatter))
    primes = primes_beyond(2 * (2 + trace // size) ** size)

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [characteristic_modulo(scatter, int(p)).tolist() for p in frame["prime"]]
            yield pd.DataFrame({"prime": frame["prime"], "residues": found})

    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(spark.sparkContext.defaultParallelism)
    product, total = math.prod(primes), [0] * (size + 1)
    for prime, found in rows.mapInPandas(residues, "prime long, residues array<long>").collect():
        rest = product // prime
        unit = rest * pow(rest, -1, prime)
        total = [(t + unit * r) % product for t, r in zip(total, found)]
    return [t - product if 2 * t > product else t for t in total]


# Roots and components ----------------------------------------------------------


def roots_above(polynomial: list[int], value: int) -> int:
    """Number of roots above ``value``, repeated ones counted as often, for a polynomial whose roots are all real.

    Moved by ``value``, the polynomial has as many positive roots as its coefficients change sign.
    """
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += moved[i - 1] * value
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def root_by_rank(polynomial: list[int], rank: int, above_all: int) -> int:
    """The ``rank``-th largest root, rounded up to a whole number; roots are between 0 and ``above_all``."""
    low, high = -1, above_all
    many, few = len(polynomial) - 1, 0
    while high - low > 1:
        middle = (low + high) // 2
        if many - few == 1:  # one root between them: the sign tells on which side
            value = 0
            for c in reversed(polynomial):
                value = value * middle + c
            found = many if value and (value < 0) == bool(many % 2) else few
        else:
            found = roots_above(polynomial, middle)
        if found >= rank:
            low, many = middle, found
        else:
            high, few = middle, found
    return high


def null_vectors(matrix: np.ndarray, number: int) -> np.ndarray:
    """``number`` orthonormal columns that a nearly singular matrix of long whole numbers all but removes.

    Solving the matrix for any start magnifies what lies in those directions. The
    first columns are the same whatever the number.
    """
    size = len(matrix)
    starts = np.random.default_rng(5).integers(1 << 20, 1 << 21, (number, size)).T.astype(object) << FACTOR_BITS
    a = np.hstack([matrix, starts])
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1 :, k] << FACTOR_BITS) // a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:] >> FACTOR_BITS
    solved = np.zeros((size, number), dtype=object)
    for k in range(size - 1, -1, -1):
        solved[k] = ((a[k, size:] << FACTOR_BITS) - a[k, k + 1 : size] @ solved[k + 1 :]) // a[k, k]
    largest = np.abs(solved).max(axis=0)
    found = np.linalg.qr(((solved << 64) // largest).astype(np.float64))[0]
    return found * np.where(found[np.abs(found).argmax(axis=0), range(number)] < 0, -1.0, 1.0)


@dataclass
class Whitening:
    """What whitening needs of a table: its size, the sums of its vectors in steps, and the components."""

    rows: int
    sums: np.ndarray
    #: Eigenvalues of the covariance of the steps, largest first, and their share in its trace.
    variances: np.ndarray
    explained: np.ndarray
    #: A column for each component.
    components: np.ndarray


def fit_whitening(vectors: DataFrame, column: str, width: int, most: int) -> Whitening:
    """The ``most`` largest components with any variance of vectors that all have ``width`` entries."""
    spark = vectors.sparkSession

    def products(some):
        steps = steps_of(some)
        return len(steps), steps.sum(axis=0).astype(object), exact_products(steps)

    count, sums, total = added_up(vectors, column, width, products, WHOLE)
    scatter = count * total - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(count, sums, np.zeros(0), np.zeros(0), np.zeros((width, 0)))
    exact = characteristic_polynomial(spark, scatter)
    polynomial = [c << ROOT_BITS * (width - i) for i, c in enumerate(exact)]
    ranks = range(1, min(most, roots_above(exact, 0)) + 1)

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rank in frame["rank"].tolist():
                root = root_by_rank(polynomial, rank, trace << ROOT_BITS)
                # Equal roots share a space, in which each takes a direction of its own.
                turn = rank - roots_above(polynomial, root)
                moved = scatter << ROOT_BITS
                moved[np.diag_indices(width)] -= root
                vector = null_vectors(moved, turn)[:, turn - 1]
                yield pd.DataFrame({"rank": [rank], "root": [str(root)], "vector": [vector]})

    rows = spark.createDataFrame([(r,) for r in ranks], "rank long").repartition(spark.sparkContext.defaultParallelism)
    found = sorted(rows.mapInPandas(solve, "rank long, root string, vector array<double>").collect())
    roots = [int(r["root"]) for r in found]
    return Whitening(
        count,
        sums,
        np.array([r / (count * count << ROOT_BITS) for r in roots]),
        np.array([r / (trace << ROOT_BITS) for r in roots]),
        np.array([r["vector"] for r in found]).T,
    )


def whiten(rows: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening]:
    """Vectors along their principal components, each with variance 1, and the whitening itself.

    Returns ``id_col``, ``deviation`` (the squared distance, in steps, of the
    vector from the mean, times the squared number of rows) and ``whitened``
    (an array of up to ``most`` numbers), a row for each row. Vectors that are
    null, hold null or non-finite entries, or have another length than most
    vectors are left out. Components without any variance are left out too, so
    a table of equal vectors has empty arrays. Repeated rows count as often as
    they stand there; an id may be missing.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 0
    rows = rows.where(F.size("vector") == width)
    if width:
        fitted = fit_whitening(rows, "vector", width, most)
    else:
        fitted = Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    scaled = fitted.components / np.sqrt(fitted.variances)

    def project(batches):
        count, sums = fitted.rows, fitted.sums
        furthest = max(map(abs, sums), default=0)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                steps = steps_of(part.column(1)) if width else np.zeros((len(part), 0), dtype=np.int64)
                most_away = count * int(np.abs(steps).max(initial=0)) + furthest
                kind = np.int64 if width * most_away**2 < 1 << 63 else object
                away = steps.astype(kind) * count - sums.astype(kind)
                deviation = (away * away).sum(axis=1)
                deviation = pa.array(deviation).cast(WHOLE) if kind is np.int64 else pa.array(deviation.tolist(), WHOLE)
                whitened = (away / max(count, 1)).astype(np.float64) @ scaled
                lengths = np.arange(len(part) + 1, dtype=np.int32) * whitened.shape[1]
                lists = pa.ListArray.from_arrays(lengths, whitened.ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), deviation, lists], ["id", "deviation", "whitened"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col), fitted


def identity_error(whitened: DataFrame, width: int, column: str = "whitened") -> float:
    """Largest difference between the covariance of ``width`` whitened columns and the identity; 0 without any."""
    if not width:
        return 0.0
    means = whitened.agg(*(F.avg(F.col(column)[i]) for i in range(width))).first()

    def products(some):
        centred = some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1) - np.array(means)
        return len(centred), centred.sum(axis=0), centred.T @ centred

    count, _, total = added_up(whitened, column, width, products, pa.float64())
    return float(np.abs(total / count - np.eye(width)).max())


def whitened_table(rows: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each vector and component, with the component's share in all variance and the whitening's error.

    Returns ``id_col``, ``component`` (from 1), ``n`` (vectors), ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.
    """
    found, fitted = whiten(rows, most, id_col, vector_col)
    found = written(found, "whitened")
    error = identity_error(found, len(fitted.variances))
    shares = F.array(*(F.lit(float(e)) for e in fitted.explained)).cast("array<double>")
    long = found.select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return long.select(
        id_col,
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
