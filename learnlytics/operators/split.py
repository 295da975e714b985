"""Seeded splits with exact sizes, independent of partitioning and row order.

Each row has a place in its class by ``(hash, key)``, where the hash is seeded,
and each class is cut at quotas computed from the class counts. No row is
sorted or moved: counts per range of hashes tell in which range a cut lies, the
range is divided until it holds few rows, and these tell the hash and key of
the cut. A row's split then follows from comparing it with the cuts.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.session import materialize


def largest_remainder(total: int, counts: dict) -> dict:
    """Share ``total`` among classes in proportion to ``counts``.

    Floors first, then one extra to the largest remainders; a remainder tie
    goes to the lower class. Computed in integers, so it is exact.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: total * c // n for k, c in counts.items()}
    rem = {k: total * c % n for k, c in counts.items()}
    left = total - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def keep_size(n: int, held_fraction: float) -> int:
    """Rows kept by a cut that holds out ``held_fraction``: ``n - ceil(fraction * n)``."""
    return n - math.ceil(Fraction(held_fraction).limit_denominator(1_000_000) * n)


#: Rows around a cut that are brought to the driver at most, and the bits by which a range of hashes is divided.
CUT_ROWS, STEP_BITS = 10_000, 10


def rows_at(df: DataFrame, key: str, seed: int, wanted: list[tuple[Column, int, int]]) -> list[tuple | None]:
    """Hash and key of the row at each place of a class, in the order of hashes and keys.

    ``wanted`` has the class as a condition, its number of rows and the place
    from 0; places beyond the last row give None. Keys must be unique.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    found: list[tuple | None] = [None] * len(wanted)
    # For each open place: the rows it is among, their number, and its place among them.
    among = {i: one for i, one in enumerate(wanted) if one[2] < one[1]}
    bits = 64
    while among:
        few = {i: one for i, one in among.items() if one[1] <= CUT_ROWS or bits <= STEP_BITS}
        many = {i: one for i, one in among.items() if i not in few}

        def each(cuts: dict, value: Column) -> DataFrame:
            """``value`` of the rows that each place is among."""
            named = [F.when(rows, F.struct(F.lit(i).alias("cut"), value.alias("value"))) for i, (rows, _, _) in cuts.items()]
            return df.select(F.inline(F.array_compact(F.array(*named))))

        if few:
            near = sorted(each(few, F.struct(hashed.alias("hash"), F.col(key).alias("key"))).collect())
            for i, (_, _, place) in few.items():
                found[i] = tuple([r["value"] for r in near if r["cut"] == i][place])
        bits -= STEP_BITS
        among = {}
        if many:
            part = F.shiftright(hashed, bits)
            counts = sorted(each(many, part).groupBy("cut", "value").count().collect())
            for i, (rows, _, place) in many.items():
                for _, value, count in (r for r in counts if r["cut"] == i):
                    if place < count:
                        among[i] = (rows & (part == value), count, place)
                        break
                    place -= count
    return found


def before(cut: tuple | None, key: str, seed: int) -> Column:
    """Whether a row comes before the row with the given hash and key; all rows do if there is none."""
    if cut is None:
        return F.lit(True)
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    return (hashed < cut[0]) | ((hashed == cut[0]) & (F.col(key) < F.lit(cut[1])))


def stratified_split(
    df: DataFrame, key: str, label: str, fractions=(0.7, 0.15, 0.15), seed: int = 42, written: bool = False
) -> DataFrame:
    """Add ``split`` (train, validation, test) keeping class shares and exact sizes.

    Train keeps ``n - ceil((1 - train) n)`` rows; of the held rows ``h``,
    validation keeps ``h - ceil(test / (validation + test) h)``. Each cut is
    shared among classes by largest remainder. There are few classes; rows with
    a null label are rejected. The input is written to the shared folder first unless
    ``written`` says it already comes from there.
    """
    df = df if written else materialize(df)
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if None in counts:
        raise ValueError(f"{label} has nulls; drop or repair them before splitting")
    n = sum(counts.values())
    train_n = keep_size(n, 1 - fractions[0])
    held = n - train_n
    val_n = keep_size(held, fractions[2] / (fractions[1] + fractions[2]))
    train_q = largest_remainder(train_n, counts)
    held_c = {k: counts[k] - train_q[k] for k in counts}
    val_q = largest_remainder(val_n, held_c)
    classes = sorted(counts)
    ends = [(k, end) for k in classes for end in (train_q[k], train_q[k] + val_q[k])]
    cuts = dict(zip(ends, rows_at(df, key, seed, [(F.col(label) == k, counts[k], end) for k, end in ends])))
    split = F.lit(None).cast("string")
    for k in classes:
        first, second = (before(cuts[k, end], key, seed) for end in (train_q[k], train_q[k] + val_q[k]))
        part = F.when(first, "train").when(second, "validation").otherwise("test")
        split = F.when(F.col(label) == k, part).otherwise(split)
    return df.withColumn("split", split)


def holdout_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42, written: bool = False) -> DataFrame:
    """Add ``split`` (train or test); test holds exactly ``ceil(test * n)`` rows."""
    df = df if written else materialize(df)
    n = df.count()
    train_n = keep_size(n, test)
    (cut,) = rows_at(df, key, seed, [(F.lit(True), n, train_n)])
    return df.withColumn("split", F.when(before(cut, key, seed), "train").otherwise("test"))


def split_sizes(n: int, fractions=(0.7, 0.15, 0.15)) -> tuple[int, int, int]:
    train_n = keep_size(n, 1 - fractions[0])
    held = n - train_n
    val_n = keep_size(held, fractions[2] / (fractions[1] + fractions[2]))
    return train_n, val_n, held - val_n
