"""Deduplication against plain pairwise comparisons."""

import itertools
import random

import numpy as np
import xxhash

from learnlytics.llm.components import connected_components
from learnlytics.llm.line_dedup import drop_shared_lines
from learnlytics.llm.simhash import near_fingerprints, probe_masks, simhash_groups
from learnlytics.llm.vector_dedup import near_vectors


def groups_of(ids, linked):
    """Smallest reachable id of each id, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1300)]
    loose = [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(60)]
    links = chain + star + loose + chain[:5]
    rng.shuffle(links)
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of({x for pair in links for x in pair}, links)
    alone = {a for a, b in loose if a == b} - {x for a, b in links if a != b for x in (a, b)}
    assert got == {i: c for i, c in want.items() if i not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_pairwise_comparison(spark, docs, odd_texts):
    prints = {i: plain_fingerprint(t) for i, t in enumerate(odd_texts)}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = groups_of(prints, linked)
    rows = simhash_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints
    }


def test_near_fingerprints_are_all_connected(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)}
    for base in list(values)[:40]:
        for _ in range(12):
            base ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(base)
    prints = dict(enumerate(sorted(values)))
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    links = near_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), 2).collect()
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert groups_of(prints, [tuple(r) for r in links]) == groups_of(prints, linked)


def test_probe_masks_catch_every_near_pair():
    rng = np.random.default_rng(4)
    sample = rng.integers(0, 2**63, 500, dtype=np.uint64)
    for total, most in ((1000, 1), (1000, 2), (10**9, 2), (10**10, 3)):
        masks = probe_masks(sample, total, most)
        for bits in itertools.combinations(range(64), most):
            changed = sum(1 << b for b in bits)
            assert any(not m & changed for m in masks)


def test_simhash_of_rows_without_ids_and_of_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (None, "other words here now")], "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash_groups(rows).collect()}
    assert got == {(None, 3), (3, 3), (None, None)}
    assert simhash_groups(no_docs).count() == 0


def plain_lines(rows):
    white = " \t\n\x0b\f\r"
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    holders = {}
    split = {i: (t or "").split("\n") for i, t in rows}
    for i, lines in split.items():
        for line in lines:
            holders.setdefault(line.strip(white).translate(low), set()).add(i)
    out = {}
    for i, lines in split.items():
        keys = [line.strip(white).translate(low) for line in lines]
        gone = [len(k) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != i for k in keys]
        out[i] = ("\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone))
    return out


def test_shared_lines_equal_a_plain_count(spark, odd_texts):
    rng = random.Random(8)
    common = ["Shared Notice: É all of this text stands in many documents", "a short one", "é" * 40, "  " + "Z" * 39 + "  "]
    rows = list(enumerate(odd_texts))
    for i in range(100, 180):
        lines = [f"own line {i} {n} with enough characters to be compared" for n in range(rng.randint(0, 4))]
        lines += [rng.choice(["", " ", "\t"]) + (c.upper() if c.isascii() and rng.random() < 0.3 else c) + "\r" for c in common if rng.random() < 0.4]
        lines += [common[0].replace("É", "é")] * rng.randint(0, 2)
        rng.shuffle(lines)
        rows.append((i * 1000, "\n".join(lines)))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, line string, n_lines int")
    got = drop_shared_lines(table).collect()
    assert {r["doc_id"]: (r["kept"], r["n_lines"], r["n_dropped"]) for r in got} == plain_lines(rows)
    assert all(r["rest"]["line"] == "x" for r in got)


def test_shared_lines_of_repeated_and_missing_ids(spark, no_docs):
    line = "this line is long enough to be compared with others"
    rows = spark.createDataFrame([(None, line), (None, line), (4, line), (4, line), (2, f"{line}\nrest")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["kept"]) for r in drop_shared_lines(rows).collect())
    assert got == [(0, ""), (0, ""), (2, "rest"), (4, line), (4, line)]
    assert drop_shared_lines(no_docs).count() == 0


def test_near_vectors_equal_pairwise_cosines(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 24))
    vectors = [list(map(float, centres[i % 12] + rng.standard_normal(24) * 0.35)) for i in range(240)]
    vectors += [vectors[3], vectors[3], [x * 2 for x in vectors[3]]]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string").repartition(3)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [(a, b) for a, b in itertools.combinations(range(len(vectors)), 2) if unit[a] @ unit[b] >= 0.9]
    linked.append((len(vectors) + 6, len(vectors) + 7))
    want = groups_of(range(len(rows)), linked)
    counts = [sum(i in pair for pair in linked) for i in range(len(rows))]
    for block_rows in (50, 8192):
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(table, block_rows=block_rows).collect()}
        assert got == {i: (counts[i], want[i], want[i] == i) for i in range(len(rows))}
    assert near_vectors(table.limit(0)).count() == 0
