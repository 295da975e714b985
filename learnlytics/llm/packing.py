"""Packing of tokenized documents into training sequences.

Each task packs the documents it reads, a bounded number at a time. Whole
stretches of a long document fill sequences of their own. For what remains of
the documents, subset sums over the lengths at hand tell which of them fill a
sequence best: one bit per sum, and walking back through the bits tells how
often each length is taken. What fills no sequence exactly is laid end to end
and cut where a sequence is full.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Documents and tokens that are packed together at most, unless one document has more.
HELD_PIECES, HELD_TOKENS = 4096, 1 << 22
CACHED_WORDS, CACHED_LENGTH = 1 << 20, 64
GROUP_WORDS = 16
BATCH_ROWS = 256
SPACED = "It's 5 o'clock, Isn't it? (co-op)\nA_b naïve\tÉtude 12.5%"

#: A stretch of a document: the document's place in a list, the tokens before it, and its length.
Piece = tuple[int, int, int]


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers.

    Where a tokenizer drops white space, a text's ids are those of its words
    in a row, so words are encoded once and remembered, in lower case if the
    tokenizer lowers ASCII letters. Other tokenizers encode whole texts.
    """

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        whole, *words = self._encode([SPACED.encode(), *SPACED.encode().split()])
        self.by_word = whole == b"".join(words) and self._encode([b" \n\t"]) == [b""]
        upper, lower = self._encode([ascii_uppercase.encode(), ascii_lowercase.encode()])
        self.lowers = upper == lower
        #: These stand for one token, but only as they are written.
        self.markers = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words, encoded in groups, which takes half the time; the places of tokens tell their words."""
        groups = [b" ".join(words[i : i + GROUP_WORDS]).decode() for i in range(0, len(words), GROUP_WORDS)]
        found = self.tokenizer.encode_batch(groups, add_special_tokens=False)
        before = accumulate((len(g) + 1 for g in groups), initial=0)
        places = [start + place for start, e in zip(before, found) for place, _ in e.offsets]
        spaces = np.frombuffer(" ".join(groups).encode("utf-32-le"), dtype="<u4") == ord(" ")
        sizes = np.bincount(np.cumsum(spaces)[np.array(places, dtype=np.int64)], minlength=len(words))
        ids = np.array([i for e in found for i in e.ids], dtype="<u4").tobytes()
        ends = [0, *(4 * np.cumsum(sizes)).tolist()]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _plain(self, text: bytes) -> bytes:
        lowered = text.lower()
        return text if any(marker in lowered for marker in self.markers) else lowered

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = [(self._plain(t) if self.lowers else t).split() for t in texts]  # at ASCII white space
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self._encode_words(new)))
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return found


@lru_cache(1)
def word_encoder(config: str) -> WordEncoder:
    """One encoder per Python process, with one thread, as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(config)


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``capacity`` together without exceeding it.

    ``counts`` has the number of pieces of each length. Among equal sums, long
    pieces are preferred, as short ones are easier to place later.
    """
    sums, steps, within = 1, [], (2 << capacity) - 1
    for length in sorted([one for one in counts if one <= capacity], reverse=True):
        left, take = min(counts[length], capacity // length), 1
        while left:
            take = min(take, left)
            steps.append((sums, length, take))
            sums |= sums << length * take & within
            left, take = left - take, take * 2
        if sums >> capacity:
            break
    total, used = sums.bit_length() - 1, Counter()
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return used


def fill_sequences(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences that whole pieces fill exactly, and the pieces that are left.

    The longest piece at hand always comes first, while there are many short
    ones to go with it.
    """
    waiting = defaultdict(list)
    for piece in pieces:
        waiting[piece[2]].append(piece)
    counts = Counter({length: len(some) for length, some in waiting.items()})
    full: list[list[Piece]] = []
    for longest in sorted(waiting, reverse=True):
        while counts[longest]:
            counts[longest] -= 1
            used = best_fill(counts, capacity - longest)
            counts[longest] += 1
            used[longest] += 1
            if sum(length * n for length, n in used.items()) < capacity:
                break
            times = min(counts[length] // n for length, n in used.items())
            full += [[waiting[length].pop() for length, n in used.items() for _ in range(n)] for _ in range(times)]
            for length, n in used.items():
                counts[length] -= n * times
                if not counts[length]:
                    del counts[length]
        del counts[longest]
    return full, [piece for some in waiting.values() for piece in some]


def cut_pieces(pieces: list[Piece], sizes: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Lay pieces end to end in sequences of the given sizes, cutting them at the ends; also returns those beyond."""
    rest, cut = pieces[::-1], []
    for room in sizes:
        cut.append([])
        while room:
            doc, start, length = rest.pop()
            taken = min(room, length)
            cut[-1].append((doc, start, taken))
            room -= taken
            if length > taken:
                rest.append((doc, start + taken, length - taken))
    return cut, rest[::-1]


def powers_of_two(total: int) -> list[int]:
    """The powers of two that add up to ``total``, largest first."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every token of every whole text once.

    ``tokenizer_path`` is a file of the tokenizers library; ``end_id`` follows
    each document. Returns a row for each piece: ``id_col``, ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place
    in its sequence). All sequences are full but the last few of each task,
    whose sizes are powers of two. Null and empty texts are only ``end_id``;
    rows that repeat an id, or have none, are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        number = TaskContext.get().partitionId() << 33
        names, ids, pieces, tokens = [], [], [], 0

        def packed(last: bool):
            """Sequences of the documents at hand, and the pieces to pack with the next ones."""
            sequences = [[p] for p in pieces if p[2] == capacity]
            full, left = fill_sequences([p for p in pieces if p[2] < capacity], capacity)
            total = sum(p[2] for p in left)
            sizes = [capacity] * (total // capacity) + (powers_of_two(total % capacity) if last else [])
            cut, left = cut_pieces(left, sizes)
            return sequences + full + cut, left

        def rows(sequences):
            flat = [(n, *piece) for n, sequence in enumerate(sequences) for piece in sequence]
            which, doc, start, length = np.array(flat, dtype=np.int64).reshape(-1, 4).T
            before = np.cumsum(length) - length
            first = np.searchsorted(which, which)
            columns = {
                "id": pa.array([names[d] for d in doc], kind),
                "start": start,
                "length": length,
                "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for _, d, s, n in flat], pa.binary()),
                "doc_tokens": np.array([len(ids[d]) // 4 for d in doc], dtype=np.int64),
                "sequence_id": which + number,
                "offset": before - before[first],
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            kind = batch.schema.field(0).type
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                encoded = word_encoder(config).encode([t or b"" for t in part.column(1).to_pylist()])
                for name, found in zip(part.column(0).to_pylist(), encoded):
                    names.append(name)
                    ids.append(found + end)
                    size = len(ids[-1]) // 4
                    pieces += [(len(ids) - 1, s, min(capacity, size - s)) for s in range(0, size, capacity)]
                    tokens += size
                    if len(pieces) >= HELD_PIECES or tokens >= HELD_TOKENS:
                        sequences, left = packed(last=False)
                        if sequences:
                            yield rows(sequences)
                        number += len(sequences)
                        kept = {d: n for n, d in enumerate(dict.fromkeys(p[0] for p in left))}
                        names, ids = [names[d] for d in kept], [ids[d] for d in kept]
                        pieces = [(kept[d], s, n) for d, s, n in left]
                        tokens = sum(n for _, _, n in left)
        if pieces:
            yield rows(packed(last=True)[0])

    rows_in = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = (
        f"id {rows_in.schema['id'].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )
    return rows_in.mapInArrow(run, schema).withColumnRenamed("id", id_col)
