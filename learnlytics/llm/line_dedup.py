"""Removal of lines that many documents share.

Line hashes are kept in sorted runs on levels. A batch of documents leaves out
the lines that an earlier run already shows to be shared, and adds the counts
of its other lines as a run of its own; when a level is full, its runs are
merged into one on the next level. Batches go from the largest ids down, so the
largest holder of a line is known as soon as the line is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.store import written

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: str) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """96 bits that stand for a line without surrounding white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    plain = F.octet_length(bare) == F.length(bare)
    key = F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


class LineRuns:
    """Runs of line hashes with the number of documents (``docs``) and the largest id (``keeper``) that hold them."""

    def __init__(self, min_docs: int, fanout: int = 4):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``h``, ``g``, ``id``, a row per document and line, with ids below all earlier ones."""
        for run in (run for level in self.levels for run in level):
            lines = lines.join(run.where(F.col("docs") >= self.min_docs).select("h", "g"), ["h", "g"], "left_anti")
        counts = lines.groupBy("h", "g").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        self._put(counts, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(written(run.sortWithinPartitions("h", "g"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = self.merged(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    def merged(self, runs: list[DataFrame] | None = None) -> DataFrame:
        """The given runs, or all, as one."""
        runs = runs or [run for level in self.levels for run in level]
        every = reduce(DataFrame.unionAll, runs)
        return every.groupBy("h", "g").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 4,
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them hold.

    Such a line stays only in the document with the largest id. Lines are
    compared without surrounding white space and with A-Z in lower case, and
    only if they then have ``min_chars`` code points. Returns ``id_col``,
    ``kept`` (the other lines joined by a newline), ``n_lines``, ``n_dropped``
    and ``rest`` (a struct of the row's other columns), a row for each row. Null and empty texts are one empty
    line. Each row counts as a document, rows repeating an id too; a row
    without an id never is the one that keeps a line if another has an id.
    """

    def long_enough(line: Column) -> Column:
        return F.length(F.btrim(line, F.lit(WHITE))) >= min_chars

    mark = F.xxhash64("text").alias("mark")
    rest = F.struct(F.lit(True).alias(id_col), *(c for c in docs.columns if c not in (id_col, text_col)))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rest.alias("rest"))
    hashes = F.transform(F.filter(text_lines("text"), long_enough), line_hash)
    low, high = docs.agg(F.min("id"), F.max("id")).first()
    low, high = low or 0, high or 0
    width = (high - low) // batches + 1
    runs = LineRuns(min_docs)
    for start in range(low + (batches - 1) * width, low - 1, -width):
        batch = (F.col("id") >= start) & (F.col("id") < start + width)
        batch = batch | F.col("id").isNull() if start == low else batch
        runs.add(docs.where(batch).select("id", F.inline(F.array_distinct(hashes))))
    shared = written(runs.merged().where(F.col("docs") >= min_docs).select("h", "g", "keeper"), "shared-lines")

    numbered = F.posexplode(text_lines("text")).alias("place", "line")
    lines = docs.select("id", mark, numbered).where(long_enough(F.col("line")))
    lines = lines.select("id", "mark", "place", line_hash(F.col("line")).alias("key")).select("id", "mark", "place", "key.*")
    extra = lines.join(shared, ["h", "g"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    extra = extra.groupBy("id", "mark").agg(F.sort_array(F.collect_set("place")).alias("dropped"))

    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.mark") == F.col("b.mark"))
    joined = docs.select("*", mark).alias("a").join(extra.alias("b"), same, "left")
    joined = joined.select("a.id", "text", "rest", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    every = text_lines("text")
    # The stretches between dropped lines, so that the work grows with the text alone.
    ends = F.concat("dropped", F.array(F.size(every)))
    stretches = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(-1)), "dropped").alias("after"), ends.alias("end")),
        lambda s: F.slice(F.col("lines"), s["after"] + 2, s["end"] - s["after"] - 1),
    )
    joined = joined.withColumn("lines", every)
    kept = F.when(F.size("dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return joined.select(
        F.col("id").alias(id_col),
        kept.alias("kept"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        "rest",
    )
