"""Token counts of byte-level byte-pair tokenizers, without making the tokens of every text.

Such a tokenizer cuts a text into pre-tokens (words, numbers, punctuation) and
splits each on its own. So each different pre-token of the corpus is tokenized
once, and a text's count is the sum over its pre-tokens. The pre-tokens used
most, a bounded number, travel to the tasks as a table; the others meet their
counts in a join.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import lru_cache
from itertools import compress, repeat
from operator import not_

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from learnlytics.llm.store import written

#: From here on, Unicode versions differ in what a letter is.
UNSETTLED = 0x530
LATER = re.compile(f"[{chr(UNSETTLED)}-\U0010ffff]")


def _class(pattern: str) -> str:
    """The settled characters that match ``pattern``, for use in a set of the ``re`` module, which is twice as fast."""
    return "".join(re.escape(c) for c in map(chr, range(UNSETTLED)) if regex.match(pattern, c))


LETTERS, NUMBERS, BLANKS = _class(r"\p{L}"), _class(r"\p{N}"), _class(r"\s")
#: The byte-level split: words, contractions, numbers and signs with the space before them, and white space.
PRE_TOKEN = re.compile(
    f" ?[{LETTERS}]++|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]++| ?[^{BLANKS}{LETTERS}{NUMBERS}]++|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
)
COMMON = 400_000
HELD = 300_000
BATCH_ROWS = 256


class PreTokens:
    """Pre-tokens of a text, and the number of tokens of each."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        self.split = self.tokenizer.pre_tokenizer
        self.added = [t["content"] for t in json.loads(config).get("added_tokens", [])]
        self.markers = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def of(self, text: str) -> list[str]:
        """All pre-tokens in order; strings of added tokens are left whole."""
        if self.added and any(a in text for a in self.added):
            parts = [self.of(part) for part in self.markers.split(text)]
            return [*parts[0], *(p for m, part in zip(self.markers.findall(text), parts[1:]) for p in (m, *part))]
        if LATER.search(text):  # the tokenizer's own tables decide
            return [text[a:b] for _, (a, b) in self.split.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def sizes(self, pre_tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]


@lru_cache(2)
def pre_tokens(config: str) -> PreTokens:
    """One tokenizer per configuration and Python process."""
    return PreTokens(config)


def _vocabulary(docs: DataFrame, config: str) -> DataFrame:
    """Each different pre-token with its ``uses`` in the corpus and its ``tokens``."""

    def collect(batches):
        uses: Counter = Counter()

        def out():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], ["piece", "uses"]
            )

        for batch in batches:
            for text in batch.column(0):
                uses.update(pre_tokens(config).of(text.as_py() or ""))
                if len(uses) > HELD:
                    yield out()
                    uses.clear()
        yield out()

    def measure(batches):
        for batch in batches:
            tokens = pre_tokens(config).sizes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], ["piece", "uses", "tokens"])

    found = docs.select("text").mapInArrow(collect, "piece string, uses long")
    found = found.groupBy("piece").agg(F.sum("uses").alias("uses"))
    return written(found.mapInArrow(measure, "piece string, uses long, tokens long"), "pre-tokens")


def _common(vocabulary: DataFrame) -> dict[str, int]:
    """Token counts of the pre-tokens used most, ``COMMON`` at most.

    Pre-tokens are taken by steps of their number of uses, so no sort is needed.
    """
    step = F.floor(F.log2("uses") * 16)
    left, least = COMMON, None
    for row in sorted(vocabulary.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    if least is None:
        return {}
    common = vocabulary.where(step >= least).select("piece", "tokens").toArrow()
    return dict(zip(common["piece"].to_pylist(), common["tokens"].to_pylist()))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text.

    Returns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, a row for each
    row. ``tokenizer_path`` is a byte-level tokenizer's JSON file; strings of
    its added tokens count as that one token, and nothing is added to a text.
    Null and empty texts count zero.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = _vocabulary(docs, config)
    common = docs.sparkSession.sparkContext.broadcast(_common(vocabulary))

    def count(batches):
        known = common.value
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                row, doc, size, sure, piece, times = [], [], [], [], [], []
                for place, name, text in zip(*(c.to_pylist() for c in batch.slice(start, BATCH_ROWS).columns)):
                    found = pre_tokens(config).of(text or "")
                    tokens = list(map(known.get, found, repeat(0)))
                    uses = Counter(compress(found, map(not_, tokens)))
                    rare = list(uses)
                    row += [place] * max(1, len(rare))
                    piece += rare or [None]
                    times += uses.values() or [0]
                    # A text's own figures stand in the first of its rows.
                    empty = [None] * (max(1, len(rare)) - 1)
                    doc += [name, *empty]
                    size += [len((text or "").encode()), *empty]
                    sure += [sum(tokens), *empty]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row, pa.int64()),
                        pa.array(doc, batch.schema.field(1).type),
                        *(pa.array(c, pa.int64()) for c in (size, sure)),
                        pa.array(piece, pa.string()),
                        pa.array(times, pa.int64()),
                    ],
                    ["row", "id", "n_bytes", "sure", "piece", "times"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    uses = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        count, f"row long, id {kind}, n_bytes long, sure long, piece string, times long"
    )
    rare = vocabulary.select("piece", "tokens")
    tokens = F.coalesce("sure", F.lit(0)) + F.coalesce(F.col("times") * F.col("tokens"), F.lit(0))
    totals = uses.join(rare, "piece", "left").groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens")
    )
    return totals.drop("row")
