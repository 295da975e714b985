"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Two fingerprints that differ in at most d bits must agree closely on some part
of their bits: if part i is allowed ``t_i`` differing bits and the sum of all
``t_i + 1`` is d + 1, at least one part stays within its allowance. The parts
hold correlated bits together, and dynamic programming picks the allowances
that promise the fewest comparisons on a sample. A part with allowance t is
probed by exact matches on what is left after leaving out any t of its bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.components import connected_components, smallest_reachable
from learnlytics.llm.store import written
from learnlytics.llm.tiles import in_tiles

BITS = 64
SEED = 42
SAMPLE_ROWS = 4096
BLOCK_ROWS = 16384


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is in over half the shingles' hashes.

    A-Z count as lower case, and ASCII white space separates words. Fewer words than a
    shingle form one shingle; no words give zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest, shingles = xxhash.xxh64_intdigest, zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a bigint) of every row's whole text."""

    def run(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _parts(bits: np.ndarray, count: int) -> list[list[int]]:
    """``count`` parts of nearly equal size, each grown from a free bit by its most correlated free bits."""
    spread = bits.std(axis=0)
    centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    related = np.abs(centred.T @ centred)
    free, parts = list(range(BITS)), []
    for left in range(count, 0, -1):
        part = [free.pop(0)]
        while len(part) < -(-(len(free) + len(part)) // left) and free:
            part.append(free.pop(int(np.argmax(related[np.ix_(part, free)].sum(axis=0)))))
        parts.append(part)
    return parts


def _share_within(bits: np.ndarray, part: list[int], most: int) -> np.ndarray:
    """Estimated share of all pairs that differ in at most 0, 1, ... ``most`` bits of ``part``.

    The larger of what independent bits would give and what the sample's neighbouring rows show.
    """
    ones = bits[:, part].mean(axis=0)
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for p in 2 * ones * (1 - ones):
        chance = chance * (1 - p) + np.concatenate([[0.0], chance[:-1]]) * p
    half = len(bits) // 2
    apart = (bits[:half, part] != bits[half : 2 * half, part]).sum(axis=1)
    seen = np.array([(apart <= t).mean() if half else 0.0 for t in range(most + 1)])
    return np.maximum(chance.cumsum(), seen)


def probe_masks(sample: np.ndarray, total: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints at most ``max_bits`` apart are equal under one of them.

    For each number of parts, dynamic programming deals max_bits + 1 units to
    the parts; u units allow a part u - 1 differing bits and none leaves it
    out. The cheapest plan by estimated comparisons and probes for ``total``
    fingerprints wins. The plan changes only the cost, never the result.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    units, plans = max_bits + 1, []
    for count in range(1, units + 2):
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for part in _parts(bits, count):
            share = _share_within(bits, part, max_bits)
            step: dict[int, tuple[float, list]] = {}
            for dealt, (cost, chosen) in best.items():
                for u in range(min(units - dealt, len(part)) + 1):
                    probes = comb(len(part), u - 1) if u else 0
                    price = cost + probes * total + (total * total / 2 * share[u - 1] * u if u else 0)
                    if dealt + u not in step or price < step[dealt + u][0]:
                        step[dealt + u] = (price, [*chosen, (part, u - 1)] if u else chosen)
            best = step
        if units in best:
            plans.append(best[units])
    chosen = min(plans, key=lambda p: p[0])[1]
    return [sum(1 << b for b in set(part) - set(out)) for part, t in chosen for out in combinations(part, t)]


def _near_in_runs(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each position and the smallest position it reaches through near fingerprints of the same key; keys are sorted."""
    at, step, label = np.arange(len(key)), 0, np.arange(len(key))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while len(at):
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        found.append((near, near + step))
        held += len(near)
        if held > 1 << 20 or not len(at):  # keep what the links say, not the links
            a, b = (np.concatenate([label[pair[i]] for pair in found]) for i in (0, 1))
            label = smallest_reachable(len(key), a, b)[label]
            found, held = [], 0
    return np.arange(len(key)), label


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct values of ``fingerprint`` with an ``id`` each. A
    chain of returned links joins any two near fingerprints; the pairs of a
    dense group aren't listed one by one.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS).select("fingerprint").collect()
    if total < 2:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    masks = probe_masks(np.array([r[0] for r in sample], dtype=np.int64).view(np.uint64), total, max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    probes = F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("probe", "mask")
    keyed = prints.select("id", "fingerprint", probes)
    keyed = keyed.select("id", "fingerprint", F.xxhash64("probe", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    groups = -(-total * len(masks) // BLOCK_ROWS)
    keyed = keyed.withColumn("part", F.pmod("key", F.lit(groups)))
    blocks = keyed.groupBy("part").agg(F.ceil(F.count("*") / F.lit(2 * BLOCK_ROWS)).alias("blocks"))
    tiles = in_tiles(keyed.join(blocks, "part"), "id", F.col("blocks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "id"])
        ids = rows["id"].to_numpy()
        own, root = _near_in_runs(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        linked = own != root
        return pd.DataFrame({"a": ids[own[linked]], "b": ids[root[linked]]})

    wanted = tiles.select("part", "tile_low", "tile_high", "id", "fingerprint", "key")
    return wanted.groupBy("part", "tile_low", "tile_high").applyInPandas(compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and group of near copies of every document.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over fingerprints at most ``max_bits`` apart.
    Null, empty and blank texts share fingerprint zero and so one group.
    Rows repeating an id are fingerprinted each; rows with a null id get a
    null component unless other rows are near, and never name one.
    """
    every = written(fingerprints(docs, id_col, text_col, shingle_words).toDF("id", "fingerprint"), "fingerprints")
    distinct = written(every.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct.where("id is not null"), max_bits))
    found = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return every.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
