"""Quality rules for web text, applied as a cascade that stops at the first rejection.

Each rule looks at one property of a text: its length, repeated passages, symbols and the
like. On a sample of the documents every rule is timed and its rejections are counted. The
rules are then applied in order of rejections per time, so most bad texts are recognised by
a cheap rule. The order changes how long a verdict takes, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import count
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.columns import texts_of
from fraudscope.llm.sampling import about

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words of a passage
_random = np.random.default_rng(8)
FACTORS = _random.integers(1, 1 << 63, WINDOW, np.uint64) | np.uint64(1)


class Text:
    """A text whose properties are found when a rule first asks for them."""

    def __init__(self, value: str):
        self.value = value

    @cached_property
    def words(self) -> list[bytes]:
        return self.value.encode("utf-8", "replace").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.value) - sum(map(self.value.count, WHITE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.value.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.value.split("\n") if line.strip(WHITE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in passages of ``WINDOW`` words that occur more than once, the first time included."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        ids = np.fromiter(map({}.setdefault, self.words, count(1)), np.uint64, self.n_words)
        ids = (ids ^ ids << np.uint64(31)) * FACTORS[0]
        ids ^= ids >> np.uint64(29)
        passages = np.zeros(n, np.uint64)
        for k, factor in enumerate(FACTORS):
            passages += ids[k : k + n] * factor
        order = np.argsort(passages)
        equal = passages[order[1:]] == passages[order[:-1]]
        if not equal.any():
            return 0
        change = np.zeros(self.n_words + 1, np.int64)
        twice = order[np.append(equal, False) | np.append(False, equal)]
        change[twice] += 1
        change[twice + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(change)))

    @cached_property
    def letters(self) -> tuple[int, int]:
        """Numbers of ASCII capitals and of all letters, those outside ASCII counted by bytes."""
        codes = np.frombuffer(self.value.encode("utf-8", "replace"), np.uint8)
        capitals = np.count_nonzero((codes >= 0x41) & (codes <= 0x5A))
        return capitals, capitals + np.count_nonzero((codes >= 0x61) & (codes <= 0x7A)) + np.count_nonzero(codes >= 0x80)


# each rule tells whether it rejects a text
RULES: dict[str, Callable[[Text], bool]] = {
    "few words": lambda t: t.n_words < 20,
    "repeated passages": lambda t: 100 * t.n_repeat_words > 30 * t.n_words,
    "repeated lines": lambda t: 100 * t.n_dup_lines > 50 * len(t.lines),
    "repeated words": lambda t: 100 * sum(map(eq, t.words, t.words[1:])) > 20 * t.n_words,
    "symbols": lambda t: 100 * t.n_symbols > 10 * t.n_words,
    "word length": lambda t: not 2 * t.n_words <= t.word_chars <= 12 * t.n_words,
    "capitals": lambda t: 100 * t.letters[0] > 40 * t.letters[1],
    "few letters": lambda t: 100 * t.letters[1] < 60 * t.word_chars,
}
BASE = ("few words", "repeated passages")


def order_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 2_000) -> list[str]:
    """The rules' names by rejections per time on about ``sample`` documents, the best first."""

    @F.arrow_udf("array<struct<rule: int, rejected: int, spent: bigint>>")
    def tried(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts_of(texts):
            row = []
            for k, rule in enumerate(RULES.values()):
                begin = time.perf_counter_ns()
                rejected = rule(Text(value))
                row.append({"rule": k, "rejected": int(rejected), "spent": time.perf_counter_ns() - begin})
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct([("rule", pa.int32()), ("rejected", pa.int32()), ("spent", pa.int64())])))

    seen = about(docs.select(key, text), key, sample).select(F.inline(tried(F.col(text))))
    totals = {row["rule"]: row for row in seen.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("spent").alias("spent")).collect()}
    worth = {name: totals[k]["rejected"] / totals[k]["spent"] if k in totals else 0 for k, name in enumerate(RULES)}
    return sorted(RULES, key=worth.get, reverse=True)


def judge(text: Column, order: Sequence[str] = tuple(RULES)) -> Column:
    """Counts of a text and the verdict of the rules, applied in ``order``.

    Returns (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).
    ``base_failed`` tells whether a text has few words or many repeated passages; ``kept``,
    whether no rule at all rejects it. Null and empty texts have no words and are rejected.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rules = list(order)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in counts)}, base_failed: boolean, kept: boolean>")
    def verdict(values: pa.Array) -> pa.Array:
        rows = []
        for text in map(Text, texts_of(values)):  # one at a time, as the words of a text take more room than the text
            base = any(RULES[name](text) for name in BASE)
            rows.append([*(getattr(text, name) for name in counts), base, not any(RULES[name](text) for name in rules)])
        kinds = [*[pa.int64()] * len(counts), pa.bool_(), pa.bool_()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)]
        return pa.StructArray.from_arrays(columns, [*counts, "base_failed", "kept"])

    return verdict(text)


def passes(text: Column, order: Sequence[str] = tuple(RULES)) -> Column:
    """Whether no rule rejects a text, as a filter: nothing is counted that the verdict doesn't need."""
    rules = list(order)

    @F.arrow_udf("boolean")
    def kept(values: pa.Array) -> pa.Array:
        return pa.array([not any(RULES[name](t) for name in rules) for t in map(Text, texts_of(values))], pa.bool_())

    return kept(text)
