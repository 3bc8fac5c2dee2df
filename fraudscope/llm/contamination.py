"""Benchmark passages inside documents, found by one scan with an Aho-Corasick automaton.

A benchmark item is cut into windows of consecutive words; the automaton holds them all, and
each document is read once whatever their number. Windows are found in a normalised copy of
the text (A-Z lowered, other marks as one space), and every hit is mapped back to word
positions, and on request to offsets in the original text.

The patterns are broadcast. Their size is checked first: a benchmark of more than ``block``
characters is dealt over several automata, each of which scans the documents in turn.
"""

from __future__ import annotations

import re
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fraudscope.llm.columns import built_once, texts_of

WORD = re.compile(rb"[^ ]+")
# every byte to itself if it belongs to a word, A-Z to a-z, and all others to a space
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)

HITS = "struct<n_words: bigint, ranges: array<struct<start: int, end: int>>, items: array<string>>"


def normal_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split()


def windows(benchmark: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """Distinct (item, pattern) rows: each window of ``width`` words, or a shorter item whole."""

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts_of(texts):
            words = [w.decode("utf-8") for w in normal_words(value)]
            rows.append([" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else [])
        return pa.array(rows, pa.list_(pa.string()))

    return benchmark.select(F.col(item).cast("string").alias("item"), F.explode(cut(F.col(text))).alias("pattern")).distinct()


class Scanner:
    """An automaton over patterns, built once per worker process."""

    def __init__(self, patterns: list[tuple[str | None, str]]):
        by_pattern: dict[str, list[str]] = {}
        for item, pattern in patterns:
            by_pattern.setdefault(pattern, []).extend([item] if item is not None else [])
        self.automaton = ahocorasick.Automaton()
        for pattern, items in by_pattern.items():
            # each byte is one character here, so that positions are positions in the bytes
            key = f" {pattern} ".encode().decode("latin-1")
            self.automaton.add_word(key, (len(key), pattern.count(" ") + 1, items))
        if by_pattern:
            self.automaton.make_automaton()

    def scan(self, text: str) -> dict:
        words = normal_words(text)
        line = b" " + b" ".join(words) + b" "
        starts, ranges, items = None, [], set()
        for end, (length, n, found) in self.automaton.iter(line.decode("latin-1")) if len(self.automaton) else ():
            if starts is None:
                starts = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
            first = int(np.searchsorted(starts, end - length + 1))
            items.update(found)
            if ranges and first <= ranges[-1][1] and first >= ranges[-1][0]:
                ranges[-1][1] = max(ranges[-1][1], first + n)
            else:
                ranges.append([first, first + n])
        return {"n_words": len(words), "ranges": [{"start": a, "end": b} for a, b in ranges], "items": sorted(items)}


def merged(ranges):
    """Word ranges in order, those that overlap or touch as one."""
    join = lambda done, r: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1).end >= r.start),
        F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, r.end).alias("end"))),
        ),
    ).otherwise(F.concat(done, F.array(r)))
    return F.aggregate(F.array_sort(ranges), F.array().cast("array<struct<start: int, end: int>>"), join)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    block: int = 4_000_000,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """Per document: its key, n_words, ranges of hit words (end exclusive) and items found.

    A null or empty text has no words. An item without an id still marks words, but can't be
    named. Items of equal text are all named.
    """
    spark = docs.sparkSession
    patterns = windows(benchmark, item, "text", width)
    size = patterns.agg(F.sum(F.length("pattern") + 16)).first()[0] or 0
    blocks = size // block + 1
    scans = []
    for k in range(blocks):
        part = patterns.where(F.pmod(F.xxhash64("item", "pattern"), F.lit(blocks)) == k) if blocks > 1 else patterns
        shared = spark.sparkContext.broadcast([tuple(row) for row in part.collect()])
        scans.append(docs.select(F.col(key), _scan(shared)(F.col(text)).alias("hit")).select(key, "hit.*"))
    if blocks == 1:
        found = scans[0]
    else:
        found = reduce(DataFrame.unionByName, scans).groupBy(key).agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("ranges")).alias("ranges"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
    return found.withColumns({"ranges": merged(F.col("ranges")), "items": F.array_sort("items")})


def _scan(shared):
    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = built_once(shared, Scanner)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        kind = pa.struct([("n_words", pa.int64()), ("ranges", span), ("items", pa.list_(pa.string()))])
        return pa.array([scanner.scan(text) for text in texts_of(texts)], kind)

    return scan


@F.arrow_udf(StringType())
def without_words(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The original text without the words of the given ranges and what lies between them."""
    out = []
    for text, cuts in zip(texts.to_pylist(), ranges.to_pylist()):
        if text is not None and cuts:
            raw = text.encode("utf-8", "replace")
            spans = [m.span() for m in WORD.finditer(raw.translate(FOLD))]
            parts, at = [], 0
            for cut in cuts:
                parts.append(raw[at : spans[cut["start"]][0]])
                at = spans[cut["end"] - 1][1]
            text = (b"".join(parts) + raw[at:]).decode("utf-8")
        out.append(text)
    return pa.array(out, pa.string())
