"""Packing and resampling against the tokenizer's library and plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnlytics.llm import jobs, packing
from learnlytics.llm.packing import WordEncoder, best_fill, fill_sequences, pack_documents
from learnlytics.llm.resampling import resample_to_target, text_features

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_packing(rows, texts, library, capacity, end_id=1):
    """Every token stands in one piece, pieces fill their sequences from the start, and sizes are as promised."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        documents[r["doc_id"]].append((r["start"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(documents) == set(texts)
    for name, text in texts.items():
        ids = np.frombuffer(b"".join(i for _, i, _ in sorted(documents[name])), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, end_id], (text or "")[:80]
        assert {n for _, _, n in documents[name]} == {len(ids)}
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity and ends[-1].bit_count() == 1


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_packed_tokens_equal_the_library(docs, odd_texts, file):
    rows = pack_documents(docs, file, capacity=64).collect()
    check_packing(rows, dict(enumerate(odd_texts)), Tokenizer.from_file(file), 64)


def test_packing_in_small_steps(docs, odd_texts, monkeypatch):
    monkeypatch.setattr(packing, "HELD_PIECES", 5)
    check_packing(pack_documents(docs.coalesce(1), WORDS).collect(), dict(enumerate(odd_texts)), Tokenizer.from_file(WORDS), 2048)


def test_only_some_tokenizers_encode_word_by_word():
    for file, by_word in ((WORDS, True), (BYTES, False)):
        with open(file, encoding="utf-8") as config:
            assert WordEncoder(config.read()).by_word == by_word


def test_word_by_word_equals_the_library():
    with open(WORDS, encoding="utf-8") as config:
        encoder, library = WordEncoder(config.read()), Tokenizer.from_file(WORDS)
    rng = random.Random(7)
    texts = ["<|ENDOFTEXT|> A<|endoftext|>.b", "ÀB\u0301 ΑΣ ΣΑ\u2009x\x1cy", "i\u0307 İ ß", "\u0301 a \u0301"]
    texts += ["".join(rng.choice("aAéÉ1.,'s- \n\t中Σ😀\u0308\xa0<|>") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    found = encoder.encode([t.encode() for t in texts])
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_fill_comes_closest():
    rng = random.Random(4)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 9)))
        sums = {0}
        for length in Counter(counts).elements():
            sums |= {s + length for s in sums if s + length <= capacity}
        used = best_fill(counts, capacity)
        assert sum(length * n for length, n in used.items()) == max(sums)
        assert all(0 < n <= counts[length] for length, n in used.items())


def test_whole_documents_fill_most_sequences():
    rng = random.Random(6)
    pieces = [(i, 0, min(2047, int(rng.expovariate(1 / 400)) + 1)) for i in range(3000)]
    full, left = fill_sequences(pieces, 2048)
    assert all(sum(p[2] for p in sequence) == 2048 for sequence in full)
    assert sorted([p for sequence in full for p in sequence] + left) == pieces
    assert sum(p[2] for p in left) < 0.02 * sum(p[2] for p in pieces)


def test_packing_odd_rows(spark, no_docs):
    assert pack_documents(no_docs, WORDS).count() == 0
    rows = spark.createDataFrame([(None, "a b", "x"), (None, "a b", "x"), (1, None, "x")], "doc_id long, text string, offset string")
    assert sorted(r["doc_tokens"] for r in pack_documents(rows.coalesce(1), WORDS).collect() if r["start"] == 0) == [1, 3, 3]


def plain_resampling(texts, target, percent, least, longest, buckets, seed):
    low = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(low))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in texts.items()}
    ours, theirs = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = ours.total(), theirs.total()
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * (s + buckets) / ((ours[b] + 1) * (t + buckets)))) for b in ours}
    out = {}
    for i, (_, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, docs, odd_texts, longest):
    target = ["one two words", None, "THA ren so über", "中文字符 tha ren"]
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resample_to_target(docs, aims, percent=40, min_words=10, longest=longest, buckets=50).collect()
    expected = plain_resampling(dict(enumerate(odd_texts)), target, 40, 10, longest, 50, 2024)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(odd_texts)


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(8)
    kinds = {"a": [f"stone{i}" for i in range(50)], "b": [f"river{i}" for i in range(50)]}
    rows = [(i, " ".join(rng.choices(kinds["ab"[i % 2]], k=30))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(kinds["b"], k=5000)),)], "text string")
    drawn = resample_to_target(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null").collect()
    assert len(drawn) == 40 and sum(r["doc_id"] % 2 for r in drawn) > 36


def test_resampling_odd_rows(spark, no_docs):
    text = " ".join(["word"] * 20)
    rows = spark.createDataFrame([(None, text, 1), (None, text, 1), (3, text, 1), (3, text, 1), (4, None, 1)], "doc_id long, text string, rank int")
    found = resample_to_target(rows, no_docs, percent=100).collect()
    assert len(found) == 5 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert resample_to_target(no_docs, rows).count() == 0


def test_runs_stay_inside_their_text():
    words, text, _ = text_features([b"a b", None, b"", b"c", b"d e f"], 2, 100)
    assert words.tolist() == [2, 0, 0, 1, 3]
    assert Counter(text.tolist()) == {0: 3, 3: 1, 4: 5}
    assert text_features([], 3, 100)[0].tolist() == []


def test_jobs_give_ranks_and_checksums(spark, docs, odd_texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    target = ["tha ren so", "one two"]
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.resample_job(spark, str(tmp_path)).collect()}
    assert found == plain_resampling(dict(enumerate(odd_texts)), target, 10, 20, 1, 10_000, 2024)
    packed = jobs.pack_job(spark, str(tmp_path))
    ids = Tokenizer.from_file(WORDS).encode(odd_texts[6], add_special_tokens=False).ids + [1]
    (row,) = packed.where(F.col("doc_id") == 6).collect()
    assert (row["start"], row["length"], row["doc_tokens"]) == (0, len(ids), len(ids))
    assert row["ids_crc32"] == crc32(np.array(ids, dtype="<u4").tobytes())
