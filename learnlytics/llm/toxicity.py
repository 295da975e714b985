"""Toxicity by the nearest labelled examples.

Examples and texts are compared by the cosine of their TF-IDF vectors over all
their words; a word weighs more the more it says about toxicity. The examples
stand in an inverted index. Rare words are looked up one by one. The weights of
common words lie in blocks of examples, and the largest weight of each word in
a block bounds what the block can add, so a search leaves out the blocks that
cannot hold one of the nearest examples. Neighbours vote by their cosines, and
their share becomes a probability by a curve that is fitted on examples which
the others judge. An even vote always means one half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.store import written

WORD = re.compile(r"\w+")
BLOCK = 256
#: Examples in each of the small groups whose largest cosines tell how near the nearest examples are at least.
GROUP = 16
BATCH_ROWS = 256
#: Words in a larger share of the examples count as common.
COMMON = 0.03
#: How much a word's information about the label adds to its weight, and how many usual examples temper that information.
#: Of eight pairs cross-validated among labelled examples, this one had the least log loss but for one with twice the first
#: number, by which a single telling word condemns a long text.
TELLING, PRIOR = 4.0, 3.0
#: The curve from votes to probabilities is fitted on a fifth of the examples, at most this many.
MEASURED = 2048
#: Steepness of that curve without any examples, how far examples easily move it, and the least one.
STEEPNESS, SPREAD, FLATTEST = 8.0, 4.0, 1.0
#: Weight of the vote for the score of a text without words, where a neighbour's vote is its cosine.
BASE_VOTE = 0.3
#: More than the rounding error of a cosine in single precision.
ROUNDING = 1e-5


def word_uses(text: str) -> Counter:
    """Uses of every word of a text in lower case."""
    return Counter(WORD.findall(text.lower()))


class ExampleIndex:
    """Labelled examples by word, for exact nearest neighbours by cosine."""

    def __init__(self, features: list[str], examples: Iterable[tuple[int, int, dict[int, int]]]):
        """``examples``: id, label and the number of uses of each feature (by position)."""
        examples = list(examples)
        uses = [pair for _, _, one in examples for pair in one.items()]
        terms, times = np.array(uses, dtype=np.int64).reshape(-1, 2).T
        names, labels = np.array([e[:2] for e in examples], dtype=np.int64).reshape(-1, 2).T
        self._build(features, names, labels, np.array([len(e[2]) for e in examples], dtype=np.int64), terms, times)

    @classmethod
    def of(cls, examples: Examples) -> ExampleIndex:
        """The index of ``examples``."""
        index = cls.__new__(cls)
        index._build(examples.words.to_pylist(), *examples.arrays)
        return index

    def _build(self, features, names, labels, lengths, terms, times) -> None:
        terms = terms.astype(np.int32)
        self.features = {f: i for i, f in enumerate(features)}
        silent = labels[lengths == 0]
        #: Share of toxic examples among those without any word: the score of a text that has none.
        self.base = float((silent.sum() + 0.5) / (len(silent) + 10))
        held = np.bincount(terms, minlength=len(features) + 1)
        toxic = np.bincount(terms, np.repeat(labels, lengths), minlength=len(features) + 1)
        usual = min(max(labels.sum() / max(len(labels), 1), 1e-6), 1 - 1e-6)
        share = (toxic + PRIOR * usual) / (held + PRIOR)
        says = share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual))
        #: Weight of one use of each word; the last one is that of words in no example.
        self.idf = (np.log((1 + len(labels)) / (1 + held)) + 1) * (1 + TELLING * says)

        spoken = lengths > 0
        names, labels, lengths = names[spoken], labels[spoken], lengths[spoken]
        self.ends = np.concatenate([[0], np.cumsum(lengths)])
        weights = (1 + np.log(np.arange(1, times.max(initial=0) + 1)))[times.astype(np.int64) - 1] * self.idf[terms]
        if len(names):
            weights /= np.repeat(np.sqrt(np.add.reduceat(weights**2, self.ends[:-1])), lengths)
        self.terms, self.weights = terms, weights
        # Examples with the same most common words share blocks, which keeps the bounds tight.
        place = np.empty(len(held), dtype=np.int64)
        place[np.argsort(-held, kind="stable")] = np.arange(len(held))
        places, leading = place[terms], []
        for _ in range(2 if len(names) else 0):
            leading.append(np.minimum.reduceat(places, self.ends[:-1]))
            places[places == np.repeat(leading[-1], lengths)] = len(held)
        #: Examples by their place in the blocks, and the reverse.
        self.order = np.lexsort((names, *reversed(leading)))
        seat = np.argsort(self.order)
        self.names, self.labels = names, labels.astype(float)

        common = np.flatnonzero(held > COMMON * len(names))
        self.slots = np.full(len(features) + 1, -1, dtype=np.int32)
        self.slots[common] = np.arange(len(common))
        rows, slots = np.repeat(seat.astype(np.int32), lengths), self.slots[terms]
        at = slots >= 0
        self.common = np.zeros((-(-len(names) // BLOCK), len(common), BLOCK), dtype=np.float32)
        self.common[rows[at] // BLOCK, slots[at], rows[at] % BLOCK] = weights[at]
        self.bounds = self.common.max(axis=2).T
        rare = np.flatnonzero(~at)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.rows, self.values = rows[rare], weights[rare].astype(np.float32)
        self.sizes = np.bincount(terms[rare], minlength=len(features) + 1)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def uses(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Words of a text by position, and their uses; words in no example share the position after all others."""
        uses = word_uses(text)
        terms = np.fromiter(map(self.features.get, uses, repeat(len(self.features))), np.int64, len(uses))
        return terms, np.fromiter(uses.values(), np.int64, len(uses))

    def _vector(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(times)) * self.idf[terms]
        return weights / np.linalg.norm(weights)

    @staticmethod
    def _least(near: np.ndarray, k: int) -> np.ndarray:
        """For each row, a value that at least ``k`` of its cosines reach: the k-th largest of the maxima of small groups."""
        tops = near.reshape(len(near), GROUP, -1).max(axis=1)
        if tops.shape[1] < k:
            return np.zeros(len(near), dtype=np.float32)
        return np.partition(tops, -k, axis=1)[:, -k] - ROUNDING

    def nearest(self, uses: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples with a cosine above zero."""
        pair = np.fromiter(uses, np.int64, len(uses)), np.fromiter(uses.values(), np.int64, len(uses))
        return self.nearest_to_each([pair], k)[0]

    def nearest_to_each(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """What ``nearest`` gives, for several texts at once, each as positions of words and their uses."""
        blocks = len(self.common)
        if not blocks:
            return [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(texts)
        near = np.zeros((len(texts), blocks * BLOCK), dtype=np.float32)
        shared = np.zeros((len(texts), len(self.bounds)), dtype=np.float32)
        vectors = []
        for n, (terms, times) in enumerate(texts):
            weights = self._vector(terms, times)
            known = terms < len(self.features)
            terms, weights = terms[known], weights[known]
            vectors.append((terms, weights))
            slots = self.slots[terms]
            shared[n, slots[slots >= 0]] = weights[slots >= 0]
            sizes = self.sizes[terms]
            at = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            near[n] = np.bincount(self.rows[at], np.repeat(weights, sizes) * self.values[at], minlength=near.shape[1])
        # Weights are positive, so what the rare words give is a lower bound for each cosine.
        most = near.reshape(len(texts), blocks, BLOCK).max(axis=2) + shared @ self.bounds
        least = self._least(near, k)
        for block in range(blocks):
            wanted = np.flatnonzero(most[:, block] >= least)
            near[wanted, block * BLOCK : (block + 1) * BLOCK] += shared[wanted] @ self.common[block]
        least = self._least(near, k)
        found, query = [], np.zeros(len(self.features))
        for n, (terms, weights) in enumerate(vectors):
            close = np.sort(self.order[np.flatnonzero((near[n] >= least[n]) & (near[n] > 0))])
            query[terms] = weights
            sizes = self.ends[close + 1] - self.ends[close]
            starts = np.cumsum(sizes) - sizes
            at = np.repeat(self.ends[close] - starts, sizes) + np.arange(sizes.sum())
            cosines = np.add.reduceat(query[self.terms[at]] * self.weights[at], starts) if len(close) else np.zeros(0)
            query[terms] = 0
            best = np.lexsort((close, -cosines.round(12)))[:k]
            found.append((close[best], cosines[best]))
        return found

    def votes(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[float, list[int]]]:
        """Share of toxic votes for each text with words, and the examples that vote, nearest first.

        Neighbours vote with their cosine; a small further vote goes to the score of a text without words.
        """
        return [
            (float((cosines @ self.labels[near] + BASE_VOTE * self.base) / (cosines.sum() + BASE_VOTE)), self.names[near].tolist())
            for near, cosines in self.nearest_to_each(texts, k)
        ]

    def scores(self, texts: list[str], k: int, steepness: float) -> list[tuple[float, list[int]]]:
        """Probability of toxicity of each text, and the examples it rests on, nearest first."""
        uses = [self.uses(text) for text in texts]
        found = iter(self.votes([u for u in uses if len(u[0])], k))
        out: list[tuple[float, list[int]]] = []
        for terms, _ in uses:
            vote, near = next(found) if len(terms) else (None, [])
            out.append((self.base if vote is None else float(probability(vote, steepness)), near))
        return out


def probability(votes: float | np.ndarray, steepness: float) -> float | np.ndarray:
    """Probability of toxicity by the share of toxic votes."""
    return 1 / (1 + np.exp(-steepness * (votes - 0.5)))


def fit_steepness(votes: np.ndarray, labels: np.ndarray) -> float:
    """Steepness of the curve from votes to labels with the least log loss; few examples leave it near ``STEEPNESS``."""
    steepness, sides = STEEPNESS, votes - 0.5
    for _ in range(30):
        chance = probability(votes, steepness)
        slope = sides @ (chance - labels) + (steepness - STEEPNESS) / SPREAD**2
        steepness = max(steepness - slope / (sides**2 @ (chance * (1 - chance)) + 1 / SPREAD**2), FLATTEST)
    return float(steepness)


class Examples:
    """Labelled examples as they travel: a fraction of their index, which each task builds."""

    def __init__(self, words: pa.Array, *arrays: np.ndarray):
        """``arrays``: ids, labels, numbers of different words, and then the words of all examples by position and their uses."""
        self.words, self.arrays = words, arrays

    def steepness(self, k: int) -> float:
        """Steepness of the curve from votes to probabilities, by examples that the others judge."""
        names, labels, lengths, terms, times = self.arrays
        chosen = np.zeros(len(names), dtype=bool)
        chosen[np.random.default_rng(0).permutation(len(names))[: min(len(names) // 5, MEASURED)]] = True
        inner, ends = np.repeat(~chosen, lengths), np.cumsum(lengths)
        others = Examples(self.words, names[~chosen], labels[~chosen], lengths[~chosen], terms[inner], times[inner])
        index, votes = ExampleIndex.of(others), []
        measured = np.flatnonzero(chosen & (lengths > 0))
        for start in range(0, len(measured), BATCH_ROWS):
            spans = [slice(ends[i] - lengths[i], ends[i]) for i in measured[start : start + BATCH_ROWS]]
            votes += [vote for vote, _ in index.votes([(terms[span], times[span]) for span in spans], k)]
        return fit_steepness(np.array(votes), labels[measured])


def fit_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 16384,
) -> Examples:
    """At most ``max_examples`` labelled documents, drawn by the hash of their ids, with all their words.

    Labels that are null or belong to no document are left out; of repeated
    ones the larger counts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(max_examples)
    sample = texts.join(F.broadcast(written(known, "example-labels")), "id")

    def count(batches):
        for batch in batches:
            uses = [word_uses(text or "") for text in batch.column(2).to_pylist()]
            words = pa.array([list(u) for u in uses], pa.list_(pa.string()))
            times = pa.array([list(u.values()) for u in uses], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), words, times], ["id", "label", "words", "uses"])

    rows = sample.select(F.col("id").cast("long"), "label", "text")
    rows = rows.mapInArrow(count, "id long, label int, words array<string>, uses array<int>").toArrow()
    rows = rows.sort_by("id")
    words, times = (rows[c].combine_chunks() for c in ("words", "uses"))
    names, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    del rows
    lengths, coded = words.value_lengths().to_numpy().astype(np.int64), words.flatten().dictionary_encode()
    times = times.flatten().to_numpy()
    times = times.astype(np.min_scalar_type(times.max(initial=0)))
    return Examples(coded.dictionary, names, labels, lengths, coded.indices.to_numpy().copy(), times)


def score_toxicity(
    docs: DataFrame, examples: Examples, id_col: str = "doc_id", text_col: str = "text", k: int = 15
) -> DataFrame:
    """Toxicity of every whole text.

    Returns ``id_col``, ``score`` (0 to 1) and ``evidence``, the ids of the
    ``k`` nearest examples, a row for each row. Null and empty texts, and
    texts without any word, get the share of toxic examples among those
    without one. The scores are written to the shared folder, and the tasks
    keep nothing of the examples.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(examples)

    def measure(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([shared.value.steepness(k)], pa.float64())], ["steepness"])

    # The index takes several times the memory of the examples, so it is built in tasks only.
    steepness = spark.range(1, numPartitions=1).mapInArrow(measure, "steepness double").first()["steepness"]

    def run(batches):
        index = ExampleIndex.of(shared.value)  # freed with the task, as Spark keeps its Python workers
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                found = index.scores([text or "" for text in part.column(1).to_pylist()], k, steepness)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([s for s, _ in found], pa.float64()),
                        pa.array([e for _, e in found], pa.list_(pa.int64())),
                    ],
                    ["id", "score", "evidence"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scores = written(rows.mapInArrow(run, f"id {kind}, score double, evidence array<long>"), "toxicity")
    shared.destroy()
    return scores.withColumnRenamed("id", id_col)
