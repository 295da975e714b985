"""SentencePiece encoding and decoding for byte-pair models.

Merging pairs step by step gives every prefix of a word exactly one last piece.
An automaton lists the pieces that end at each position; the one that can
follow the last piece of the prefix before it is the prefix's own. Walking back
from the end of the word recovers its pieces.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 1 << 18
CACHED_PAIRS = 1 << 17
CACHED_LENGTH = 48
BATCH_ROWS = 128


class PieceTable:
    """Encoder and decoder of one model file's content.

    For byte-pair models with byte fallback and without user-defined pieces.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = sentencepiece.SentencePieceNormalizer(model_proto=model).normalize
        library, size = self.library, self.library.get_piece_size()
        special = [
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
            for i in range(size)
        ]
        self.ids = {library.id_to_piece(i): i for i in range(size) if not special[i]}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        by_score = sorted(self.ids, key=lambda p: -library.get_score(self.ids[p]))
        self.rank = {piece: n for n, piece in enumerate(by_score) if len(piece) > 1}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            parts = self._merge(piece)
            if len(parts) == 2:
                self.halves[piece] = (parts[0], parts[1])
            if len(parts) < 3:  # others never come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = self._stretches()
        self.cached = lru_cache(CACHED_WORDS)(self._encode_word)
        self.fits = lru_cache(CACHED_PAIRS)(self._fits)

    def _stretches(self) -> re.Pattern:
        """Stretches of text that no piece reaches across, as far as the vocabulary allows to cut."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return re.compile("(?s).+")
        inside = {c for piece in self.ids for c in piece}
        line = "".join(c for c in "\n\r\t" if c not in inside)
        letters = "A-Za-z\u00c0-\u024f"
        attached = re.compile(f"[{letters}]([{re.escape(string.punctuation)}])")
        joined = {mark for piece in self.ids for mark in attached.findall(piece)}
        marks = [c for c in string.punctuation if c not in joined]
        ends = re.escape(SPACE + line + "".join(marks))
        # A plain word ends at white space or at a sign that no piece attaches to a letter.
        plain = f"{SPACE}*[{letters}]++(?![^{ends}])"
        return re.compile(f"{plain}|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + (f"|[{line}]+" if line else ""))

    def _merge(self, piece: str) -> list[str]:
        """The last two parts that merging makes of a piece; more if it gets stuck before."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == len(self.ids):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Undoes the merges inside both, latest first, and looks whether the two
        parts at the seam would have been merged with each other before.
        """
        rank, halves = self.rank, self.halves
        until, seam_first = len(rank) + len(self.ids), False
        while True:
            joined = rank.get(left + right)
            if joined is not None and (joined < until or seam_first and joined == until):
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                until, seam_first, left = a, False, halves[left][1]
            else:
                until, seam_first, right = b, True, halves[right][0]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        last, fits = [""] * (len(word) + 1), self.fits
        for end, piece in self.automaton.iter(word):
            if not last[end + 1]:
                before = end + 1 - len(piece)
                if not before or fits(last[before] or word[before - 1], piece):
                    last[end + 1] = piece
        out: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            if piece:
                out.append(self.ids[piece])
                end -= len(piece)
            else:  # a character outside the vocabulary
                end -= 1
                out.extend(self.byte_ids[b] for b in reversed(word[end].encode()))
        out.reverse()
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for word in self.words.findall(self.normalize(text)):
            out += self.cached(word) if len(word) <= CACHED_LENGTH else self._encode_word(word)
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(2)
def piece_table(model: bytes) -> PieceTable:
    """One table per model and Python process."""
    return PieceTable(model)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text, and the text they decode to.

    Returns ``id_col``, ``ids`` and ``decoded``, a row for each row. Null and
    empty texts have no ids and decode to the empty text. The model file is
    read where this is called and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches):
        table = piece_table(model)
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids = [table.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = [table.decode(i) if i else "" for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["id", "ids", "decoded"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
